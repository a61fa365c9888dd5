"""Readers and writers. Paths can be any URI supported by the Hadoop FileSystem API."""
