"""Built-in queries over a warehouse folder. Each takes ``(spark, data_dir)``.

Queries that write output use a new folder under ``spark.checkpoint.dir`` and never modify ``data_dir``.
"""
