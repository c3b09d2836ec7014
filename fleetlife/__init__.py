"""fleetlife: remaining-useful-life analytics for fleets of monitored machines, on Spark.

The package turns delivered sensor readings into labelled, cleaned and featured
tables, profiles them, and trains and scores regressors of remaining life.  Every
step is a Spark DataFrame job: inputs are tables, results are tables.

Subpackages:

* ``sources``   -- reading delivered lines, truth files and stored layers.
* ``functions`` -- column expressions shared by many jobs.
* ``operators`` -- reusable DataFrame -> DataFrame building blocks.
* ``plans``     -- complete jobs over a folder of tables, one function per report.
* ``streaming`` -- incremental versions of the ingest and rolling-feature jobs.
"""

__version__ = "0.1.0"
