"""Batch jobs that persist their results: loads, builds, upserts and incremental refreshes."""
