"""Structured Streaming jobs: landing the activity log and keeping results current as rows arrive.

Each job runs with a checkpoint folder, so a stopped or failed run resumes where it left off without
losing or double-counting rows. Results kept current by ``foreachBatch`` are written as a change log
partitioned by micro-batch id: a replayed batch overwrites its own partition, which makes the write
idempotent, and readers take the newest version per key.
"""
