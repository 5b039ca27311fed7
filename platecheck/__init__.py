"""platecheck: restaurant inspection and tax-lot analytics on Apache Spark.

The library turns raw inspection records and building (tax-lot) records into
cleaned landing tables, one joined analysis table and a family of reports,
chart tables and headline findings.  Every step is a DataFrame transformation
that Catalyst plans and executes; ingestion runs as Structured Streaming
queries over message topics or as batch jobs over stored feed pages.

Subpackages:

* ``functions``  -- column expressions (rates, bands, title case, JSON decoding)
* ``sources``    -- landing tables, message topics, the paged feed, CSV exports
* ``operators``  -- DataFrame -> DataFrame steps: cleaning, joins, reports
* ``plans``      -- composed jobs taking ``(spark, tables_dir)``
* ``streaming``  -- continuous ingestion and running reports
"""

__version__ = "0.1.0"
