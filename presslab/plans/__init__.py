"""Batch jobs.  Each module holds DataFrame-to-DataFrame operators and, at the end,
job functions ``*_job(spark, data_dir)`` that read the stored tables and run them."""
