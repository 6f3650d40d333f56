"""tablekit: Spark-native preparation and analysis of large ordered tables.

The library derives features (column math, rolling means, deviations and
z-scores, lags, changes and group means), computes grouped statistics, filters
rows against table-wide values, profiles columns and narrows their types, reads
and writes CSV and Parquet, and generates repeatable synthetic data.  Every
operation is a DataFrame transformation planned by Catalyst, so the same code
runs on a laptop and on a large cluster.

Layout:

* ``tablekit.sources``   - table loading, CSV text parsing, file sinks, generators
* ``tablekit.functions`` - column expressions (scalar features)
* ``tablekit.operators`` - reusable DataFrame operators (aggregates, ordering,
  rolling windows, profiling, type narrowing)
* ``tablekit.plans``     - named jobs over the readings feed and the uploads
* ``tablekit.streaming`` - Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
