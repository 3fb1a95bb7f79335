"""tideline: clickstream, sensor and text jobs on Spark DataFrames.

The package turns raw log lines into typed tables and computes page views,
daily unique visitors, ad clicks by region, word counts, running totals and
the first, peak and latest record per key, on batch tables and on Structured
Streaming input alike.

Layout:

* ``functions`` - column expressions (field splitting, strict number parsing,
  day derivation, JSON and text rendering).
* ``sources``   - readers for line tables, raw text folders and message topics.
* ``operators`` - ``DataFrame -> DataFrame`` transformations.
* ``sinks``     - writers for text folders, keyed SQL tables, key-value hashes
  and message topics.
* ``streaming`` - streaming pipelines built on the same operators.
* ``plans``     - whole jobs: read the tables under a folder, run an operator
  chain, return or write the result.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
