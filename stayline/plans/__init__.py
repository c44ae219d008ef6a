"""Named queries and jobs: functions that take ``(spark, data_dir)`` and return a DataFrame.

They read input tables from ``data_dir`` and compose operators, models and jobs. Those that write output accept
an ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``. Each subpackage keeps reference
SQL alongside its ``queries.py``, which the tests use to verify the results.
"""
