"""Domain jobs: silver builds, the star schema, reports, quality checks and marts.

Each job has a table-level form (DataFrames in, DataFrame out) and a job form that takes
``(spark, data_dir)`` and reads the landed tables itself.
"""
