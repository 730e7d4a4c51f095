"""Structured Streaming jobs over landed feeds, sharing the batch operators.

Each job reads a feed folder as a file stream, parses every micro-batch
once inside foreachBatch and appends the parsed facts to logs partitioned
by micro-batch id (see streaming.logs); the tables it maintains are the
batch merges of the stored rows with all logged facts. Data of any age is
accepted: the merges are keyed on arrival order, not on event time, and
nothing expires.
"""
