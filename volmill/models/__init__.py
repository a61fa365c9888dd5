"""Fitted models.

Pooled models are fitted from Spark aggregates, so only a few summary statistics are collected to the driver. Models
with one fit per curve, surface or symbol run in NumPy over Arrow batches, with many fits per batch.
"""
