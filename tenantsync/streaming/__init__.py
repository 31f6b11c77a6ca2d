"""Continuous ingestion with Structured Streaming.

Rows may arrive weeks late or be redelivered at any time, and neither may cause data loss. A watermark can
therefore never expire per-row state, so these streams deduplicate against the stored tables instead of
keeping every key in a state store. Each ``start_`` function resumes from its checkpoint if one exists.
"""
