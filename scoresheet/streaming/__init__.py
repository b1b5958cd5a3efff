"""Streaming jobs that incrementally update tables as archives and game deliveries arrive.

Each job stores its checkpoint and tables in one output directory. When restarted on that
directory, it resumes from the checkpoint with exactly-once semantics.

No job uses a watermark, because games can arrive days late and must still be counted. Unbounded
state is stored in Parquet tables, from which each batch reads only the affected days or IDs.
Spark's state store holds only per-bracket or per-player aggregates.
"""
