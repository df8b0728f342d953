"""Batch jobs.

Every job is a function with the signature ``(spark, source, ...)`` that returns a DataFrame. ``source`` is
anything that ``revtrail.sources.tables.open_tables`` accepts. Jobs that write files also take an ``output``
directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
