"""Streaming equivalents of the batch tables, updated incrementally as trips arrive.

Clerks can enter trips weeks late, so no stream uses a watermark to drop rows. Every stream
resumes from its checkpoint, and every sink is idempotent when a batch is replayed.
"""
