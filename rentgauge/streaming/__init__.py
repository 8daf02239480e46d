"""Structured Streaming jobs over the score-record stream and new reviews.

Stateful results are kept in Spark's checkpointed state store; each
micro-batch's changed rows are upserted into a keyed table through
``foreachBatch`` (see ``changelog``), so a replayed batch overwrites its own
output and a restart neither loses nor double-counts anything.
"""
