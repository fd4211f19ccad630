"""Spark jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Pass the same directory again to reuse or resume an earlier run. Each
module has a ``*_sql.py`` counterpart with reference SQL, which the tests run on DuckDB.
"""
