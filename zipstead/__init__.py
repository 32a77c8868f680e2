"""zipstead: US housing-market tables built with Spark.

The library reads public appraisal, listing, sales, home-value and postal
sources, maps census tracts to ZIP codes, rolls every price source up to one
row per ZIP code and calendar year, and joins the results into a fact table
with a companion ZIP dimension.  Every step is an ordinary DataFrame function,
so the same code runs on a laptop and on a large cluster.

Layout:

* ``functions``  column expressions (strict casts, parsers, missing values)
* ``operators``  table operators that work on any columns
* ``sources``    readers for the delivered file formats and stored snapshots
* ``sinks``      snapshot, publish and warehouse writers
* ``plans``      the housing pipelines, reports and end-to-end flows
* ``streaming``  incremental versions of the rollups
* ``jobs``       one entry point per job, taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
