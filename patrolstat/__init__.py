"""patrolstat: police-deployment analytics on Spark.

The library answers questions about how a police force is deployed across
city districts: residents and officers per district, duty hours, complaint
locations, officer and resident race composition, district areas and
densities, an officer-level feature table with tree classifiers, and
log-normal summaries of daily officer density.

Layout:

* ``sources``    -- declared schemas for the raw tables and file sinks.
* ``functions``  -- column expressions (time, ratios, geometry, normal laws).
* ``operators``  -- generic DataFrame operators that know nothing about
  police data (spatial and interval joins, zero-fill, exact ranks, ...).
* ``plans``      -- the analyses, each a function ``(spark, data_dir)``
  returning a DataFrame.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
