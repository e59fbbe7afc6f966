"""Structured Streaming jobs: continuous ingest and monitoring of landed data.

Every job reads a folder of Parquet files as a stream and keeps its progress in
a checkpoint folder, so a restarted query resumes where it stopped.  Jobs that
need ordered, all-or-nothing work per micro-batch use ``foreachBatch`` and
write each batch's output to a folder named by the batch id with overwrite: a
batch replayed after a failure replaces its own output instead of adding to it.
"""
