"""saleslens: profit analytics for order lines on Apache Spark.

The package turns a raw order-line feed into typed current lines, derives
per-line costs, margins, risks and labels, builds a star schema, scores data
quality, and computes business summaries, statistical tests and profit models.
Every step is a DataFrame-to-DataFrame function planned by Spark.
"""

__version__ = "0.1.0"
