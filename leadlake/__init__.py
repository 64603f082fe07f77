"""leadlake: Spark jobs that turn raw CRM, lead-auction, case and payment tables into analysis-ready marts.

Layers:

* ``sources``   reading raw tables and seeds, landing files, database syncs, change application and publishing.
* ``functions`` column expressions for cleaning text, dates, money, id lists and JSON.
* ``operators`` reusable DataFrame operators (rule classification, top-1 per key, graph components,
  sketches, data-quality checks).
* ``plans``     the staging views, marts and reports built from those operators.
* ``streaming`` Structured Streaming jobs for landing and keeping results current.
* ``jobs``      one function per published query, taking ``(spark, raw_dir)``.
"""

__version__ = "0.1.0"
