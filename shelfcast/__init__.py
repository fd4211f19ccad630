"""Retail demand forecasting and replenishment on Spark.

``plans`` contains the jobs, which read a directory of tables and return a result. They build on
``sources`` (table I/O), ``operators`` (DataFrame transformations),
``functions`` (column expressions), ``forecasting`` (quantile models) and ``streaming``.
"""

__version__ = "0.1.0"
