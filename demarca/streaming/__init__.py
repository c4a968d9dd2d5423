"""Structured Streaming jobs that incrementally update stored tables.

Each ``track_...`` function takes a stream and an output folder and returns a writer that can be
started with any trigger. Restarting with the same folder resumes from the checkpoint, and batch
writes are idempotent. No watermarks are used: rows can arrive weeks late and must not be dropped.

Each ``stream_...`` job backfills such a table by replaying a stored input table as a stream.
"""
