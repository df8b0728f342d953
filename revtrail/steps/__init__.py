"""Report pipeline steps that can be run individually.

Use these to inspect intermediate results when a report row is incorrect or missing. They take the same
``(spark, source)`` arguments as the jobs and use the same operators. Only the steps that save results write output.
"""
