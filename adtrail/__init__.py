"""adtrail: chat-to-revenue ad attribution on Spark.

Messaging events, conversation history, shop orders and daily ad spend are
read as DataFrames, merged into six stored tables, and reported as per-ad
return on ad spend, contact and coverage figures and customer lifetime value.

Layout:
  sources/    reading landed JSON feeds and the stored tables, writing exports
  functions/  column-level helpers (phones, periods, number parsing)
  operators/  DataFrame-in, DataFrame-out merges, touches and joins
  plans/      the reports and the batch jobs built from the operators
  streaming/  Structured Streaming jobs that share the batch operators
  jobs.py     one function per named job, taking (spark, root)
"""

__version__ = "0.1.0"
