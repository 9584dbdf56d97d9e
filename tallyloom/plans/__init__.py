"""Multi-step batch jobs that read a directory of tables and write their results.

Each job takes ``(spark, data_dir, output_dir)`` and returns the data it wrote, or a summary of it.
``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``. Rerunning an interrupted
job with the same arguments resumes the remaining work; output is never deleted or overwritten.
"""
