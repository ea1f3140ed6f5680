"""Job definitions. Each job takes a SparkSession and a data directory and returns its result.

Jobs that write files also accept an output path, which defaults to a new folder under
``spark.checkpoint.dir``. Where a job can be expressed in plain SQL, a constant next to it holds a
DuckDB reference query over views named after the input tables; the tests compare the two results.
"""
