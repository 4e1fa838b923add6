"""Structured Streaming jobs: the same results as the batch jobs, kept up to
date as prints, downloads and headlines arrive.

Each job reads a folder of landed Parquet files as a stream, keeps its state in
``checkpoint`` (so a restart resumes without loss or double counting) and
writes its result table with idempotent keyed merges from ``foreachBatch``.
"""
