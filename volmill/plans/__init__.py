"""Batch jobs. Each reads its inputs, composes operators and writes its results under a data root.

Every job is safe to rerun: it either overwrites its previous output or resumes where it stopped.
"""
