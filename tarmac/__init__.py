"""tarmac: flight-delay analytics on Spark DataFrames.

The package turns raw airline on-time deliveries, the airport lookup file and the
aircraft registry into typed tables and delay reports. Every operator is a plain
function over DataFrames or Columns, so it runs unchanged on a laptop session or
on a large cluster; the caller owns the SparkSession.

Subpackages:

* ``functions`` - Column-to-Column helpers (strict number parsing, naive and
  quote-aware field splitting, clamping, truncating division, text clean-up).
* ``sources`` - the positional flight layout, lookup-file parsers, text-line
  scans and table writers.
* ``operators`` - keyed delay totals, counts and means, correlations, data-quality
  checks, route hops, approximate sketches and integer linear algebra.
* ``plans`` - the end-to-end jobs: each reads the delivered tables from a folder
  and returns the result DataFrame.
* ``streaming`` - Structured Streaming versions of the load and the running means.
"""

__version__ = "0.1.0"
