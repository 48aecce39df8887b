"""ledgerlens: budget-versus-actual analytics for multi-branch ledgers on Apache Spark.

The package reads a ledger of actual and budgeted amounts, a branch directory
and a small rules table, and produces the report's sections, headline figures,
data-quality views, analytics and the multi-year JSON document as Spark
DataFrames. See ``ledgerlens.jobs`` for the entry points.
"""

__version__ = "0.1.0"
