"""flightmart: airline on-time performance analytics on Apache Spark.

The package loads yearly on-time flight files, cleans them, enriches them with
carrier and airport details, stores a month-partitioned fact table and builds
the core table, dimensions, marts and dashboard reports on top of it.  It also
carries general table operators (deduplication, pivot, unpivot, schema-aligning
unions, number and date series, surrogate keys) and data-quality checks, all as
DataFrame functions that Spark plans and runs at cluster scale.

Layout:

* ``functions``  - Column expressions (clock parsing, keys, safe arithmetic, URLs).
* ``sources``    - file and table readers, yearly staging and seed loading.
* ``operators``  - generic table operators, joins, data-quality checks, graph rank.
* ``plans``      - the flight model: enrich, staging view, core table, marts, reports.
* ``streaming``  - continuous staging of arriving flight files.
* ``jobs``       - runnable jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
