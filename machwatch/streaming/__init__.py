"""Structured Streaming jobs: continuous ingest into the reading log, live
views, and incremental maintenance of hourly partials, rollups and scores.

Every job reads its source as a file stream, keeps its progress in a
checkpoint folder and writes idempotently, so a stopped or failed job
resumes where it left off and a replayed micro-batch changes nothing.
"""
