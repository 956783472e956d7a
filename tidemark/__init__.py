"""tidemark: change data capture and slowly changing dimensions on Apache Spark.

The library keeps a keyed dimension table in step with its sources:

* CSV batches land in a stage, are parsed with a fixed positional schema and
  appended to a staging table (``sources``, ``streaming``);
* staged rows are merged into a current-state table (Type 1), optionally with
  deletes, conditional clauses or a previous-value column (Type 3)
  (``operators.merge``);
* row-level change feeds are derived from two table states or netted from a
  change log (``operators.changes``);
* change feeds are folded into a full version history (Type 2)
  (``operators.history``);
* audit, monitoring and fact-join reports read those tables (``operators.audit``,
  ``operators.facts``, ``operators.runs``, ``operators.quality``).

Every operator is a function from DataFrames to a DataFrame, parameterised by a
``Dimension`` (key and tracked columns), so any keyed table can be maintained.
End-to-end loads with exactly-once table writes live in ``plans``; the
Structured Streaming jobs in ``streaming`` wrap the same batch functions.
"""

from tidemark.spec import CUSTOMER, Dimension

__all__ = ["CUSTOMER", "Dimension"]
