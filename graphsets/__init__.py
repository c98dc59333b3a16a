"""Spark-native operators for weighted directed graphs and collections of token sets.

Every operator is a function from DataFrames to DataFrames built from Spark's own
expressions, joins, aggregations and windows, so the data stays distributed and
Catalyst plans the work.  The sub-packages are:

* ``graphsets.sources``   - readers of landed tables and raw text lines, text sinks,
  incremental file loaders.
* ``graphsets.functions`` - column-expression helpers (field splitting, number
  validation, exact integer ceilings, plain decimal text, word normalisation).
* ``graphsets.operators`` - edge statistics, traversals, connected components,
  set-similarity joins, sketches, snapshots.
* ``graphsets.plans``     - named queries over a folder of tables and command-line jobs.
* ``graphsets.streaming`` - Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
