"""Named jobs over a folder of input tables.

Every function here takes a SparkSession and the folder holding the input
Parquet tables and returns a DataFrame; jobs that must persist tables write
below the session's ``spark.checkpoint.dir``.
"""
