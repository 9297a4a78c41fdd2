"""rawform: land raw web pages and JSON API responses on Spark and turn them into
clean, typed tables.

The library is a set of plain functions over DataFrames:

* ``sources``    reading landed tables, gating responses, fetching URLs
* ``functions``  column expressions for text, JSON values and HTML pages
* ``operators``  generic table operators: keyed merges, id stamping, key checks,
                 skew-safe sequence numbering, hierarchy walks, sketches
* ``plans``      the two pipelines: the product catalog and the OKR API
* ``streaming``  the same loads run incrementally with Structured Streaming
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
