"""clickwell: clickstream and order-warehouse analytics on Spark.

The package turns raw shop inputs (app-log and database-change topics, flat
click, order, login and traffic logs, and fixed dimension tables) into detail,
wide and summary tables and dashboard answers, in batch and as Structured
Streaming jobs. Every job is a DataFrame -> DataFrame function so that Catalyst
plans the whole chain.

Subpackages:
  sources    reading and decoding inputs, and file sinks
  functions  column expressions (time, text, money, arrays) and UDF helpers
  operators  reusable relational, skew-aware, ordering, sequence and state operators
  plans      one function per report or layer, bound to the input tables
  streaming  checkpointed streaming forms of the layers
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
