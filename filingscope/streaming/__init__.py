"""Incremental ingest with Structured Streaming.

Each stream lands the rows it parses in an append-only log keyed by micro-batch
id, overwriting that batch's folder on replay, so a restart after a failure
never duplicates rows.  The keyed table is the batch merge of the log, which
makes the result independent of arrival order: a late file or an earlier fetch
that arrives last still wins where the batch rules say it should.
"""
