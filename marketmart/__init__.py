"""Marketplace analytics on Spark.

Raw marketplace exports (orders, buyers, sellers, products, order lines, payments,
reviews, zip-prefix locations and two lookups) are typed, cleaned into a star schema of
eight dimensions and two facts, scored for review sentiment and published as files or
catalog tables.  Business indicators (revenue, orders, customers, delivery, payments,
reviews) are plain DataFrame transformations over that schema.

Layout:

* ``functions``  column expressions: strict parsing, keys, calendar parts, tokens
* ``operators``  reusable DataFrame steps: keep-first dedup, edge trimming, shares,
  sentiment scoring, connected components, bounded-memory heavy hitters
* ``sources``    reading raw sources, folder loading, previews, CSV and catalog sinks
* ``plans``      the star schema, indicators, quality reports, analyses and models
* ``streaming``  Structured Streaming jobs over arriving export files
* ``jobs``       one function per job taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
