"""Standard reports: predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Reports call the generic operators and jobs with fixed parameters, so they also serve as usage examples. Reports that
write tables put them in a new directory under ``spark.checkpoint.dir``. Each report that can be expressed in SQL has a
DuckDB reference query alongside it, which the tests run as an independent check.
"""
