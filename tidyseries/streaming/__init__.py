"""Structured Streaming versions of the ingest, load and rollup jobs.

Every job reads its source table as a stream of Parquet files, keeps its
progress and state in a checkpoint folder, and can be stopped and restarted
without losing or repeating rows.  ``run_available`` drives a job over
everything present now (``availableNow`` trigger) and returns when done.
"""
