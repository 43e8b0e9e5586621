"""Structured Streaming jobs that update stored tables as feed files arrive.

Rows can arrive months late and restatements years late, so no job uses a watermark or drops late
data. Each job resumes from its checkpoint, and replaying a micro-batch is idempotent.

Each micro-batch uses the master data as of processing time. Master data changes do not restate
aggregates that receive no new rows; run a batch build to update those.
"""
