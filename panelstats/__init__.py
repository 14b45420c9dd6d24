"""Analytics on keyed cumulative time series with PySpark.

Running totals reported per area and day (confirmed cases and deaths per state
or county) are turned into daily changes, scored, cleaned of corrections,
rolled up by month, ranked, joined to population figures and checked for
quality.  Every operator is a ``DataFrame -> DataFrame`` transformation built
from Spark's own expressions, so Catalyst plans it and executors run it.

Layout:

* ``panelstats.sources``   – table readers, population payload parsing, sinks
* ``panelstats.functions`` – column expressions (safe division, clipping, ...)
* ``panelstats.operators`` – reusable transformations (deltas, z-scores, ...)
* ``panelstats.plans``     – the analyses and batch jobs, one function each
* ``panelstats.streaming`` – Structured Streaming jobs over the county feed
"""

__version__ = "0.1.0"
