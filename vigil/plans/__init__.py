"""End-to-end jobs over named tables.

Every function here takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  Jobs that must persist output write it
under the session's checkpoint root (``spark.checkpoint.dir``).
"""
