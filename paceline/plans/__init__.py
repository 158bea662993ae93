"""Batch jobs. Each takes storage locations, composes operators and publishes its tables atomically.

An input location is a Parquet file or folder, or the output folder of another job. Every job
returns the :class:`~paceline.sources.store.Version` that it published.
"""
