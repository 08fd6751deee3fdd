"""Batch jobs over a directory of input tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output also take
``work_dir``: pass the same directory again to resume or rerun the job, or omit it to use a
new directory under ``spark.checkpoint.dir``.
"""
