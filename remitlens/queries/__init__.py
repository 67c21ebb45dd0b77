"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

They compose the operators and jobs with their default parameters. Queries that write output take an
optional ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Where a query can be expressed in plain SQL, the equivalent statement is stored alongside it as ``<query>.sql``.
"""
