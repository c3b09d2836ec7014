"""Complete jobs over a folder of tables.

Every job is a function ``(spark, tables) -> DataFrame`` where ``tables`` is the
folder holding ``engine_readings.parquet``, ``rul_file_lines.parquet``,
``model_predictions.parquet`` and the catalogs.  Jobs are lazy: they return the
plan, and the caller decides whether to collect, write or stream it.
"""
