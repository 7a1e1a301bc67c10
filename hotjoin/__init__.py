"""hotjoin: skew-aware joins and key statistics for PySpark.

The library joins a large table that is skewed on a few keys (purchases) to a
dimension table (shoppers) without sending all rows of a hot key to one task.
It finds the hot keys, joins their rows map-side against a size-checked
broadcast of the matching dimension rows, shuffles only the remaining rows and
returns exactly the bag of rows an ordinary inner join returns.

Around that core it offers strict readers for comma-separated exports, the
nested-tuple text writer, reproducible table generators, sketches for hot-key
detection and join sizing, batch loads that load each landed file once, and
Structured Streaming jobs over the same data.

Subpackages:

- ``sources``: reading tables and raw export lines, writing results safely.
- ``functions``: column expressions (strict number parsing, tuple formatting,
  hash-based random draws).
- ``operators``: DataFrame-in, DataFrame-out building blocks (key counts,
  hot-key detection, joins, sketches, sampling, balancing).
- ``plans``: whole jobs and named queries over a folder of tables.
- ``streaming``: Structured Streaming versions of the counting, joining,
  de-duplicating and ingesting jobs.
"""

__version__ = "0.1.0"
