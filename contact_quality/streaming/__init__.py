"""Incremental jobs on Structured Streaming.

Each job reads arriving files with a streaming source, keeps its progress in
a checkpoint location (so a restart resumes where it stopped and no file is
counted twice) and keeps its result as versioned Parquet tables written by
``foreachBatch``; a version is named after its micro-batch id, so a batch
replayed after a failure rewrites nothing that was already committed.
"""
