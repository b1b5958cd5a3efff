"""Batch jobs.

Each ``run_<job>(spark, data_dir, ...)`` entry point runs a job on the tables in a data directory
and returns the result. Its companion functions apply the same logic to any DataFrame or archives.
"""
