"""Operators for preparing text and embedding corpora: each works on whole tables as Spark jobs."""
