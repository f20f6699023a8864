"""Batch jobs, organized into one package per domain.

In each package, ``jobs`` contains the entry points, which take a session and a source and handle
all I/O. The other modules contain DataFrame transformations. The ``sql`` directory contains
equivalent DuckDB queries used to validate the results independently.
"""
