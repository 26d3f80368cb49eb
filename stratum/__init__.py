"""stratum: statistical analysis, model fitting, basket mining, file-drop ingest
and data-platform monitoring as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- reading the landing-zone tables, drop-folder feeds and
  workbooks; writing report and staging tables.
* ``functions`` -- column expressions (normal distribution, readable sizes,
  number parsing) and the small probability tails used on result rows.
* ``operators`` -- DataFrame -> DataFrame building blocks: profiling,
  cleaning, order statistics, hypothesis tests, models, clustering,
  itemset mining and monitoring reports.
* ``plans``     -- the named jobs, each a function of (spark, table_dir).
* ``streaming`` -- incremental versions of the ingest and anomaly jobs.
"""

__version__ = "0.1.0"
