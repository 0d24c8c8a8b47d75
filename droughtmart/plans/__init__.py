"""Job definitions. Each job takes a Spark session and a directory of input tables, and returns a DataFrame.

Jobs that write data also take an output directory, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job's result can be expressed in plain SQL, a reference query in DuckDB's
dialect is stored next to the job as ``<job name>.sql``, and the tests compare the job's output against it.
"""
