"""Readers and writers: the published feed, Parquet snapshots, the raw zone, the stage."""
