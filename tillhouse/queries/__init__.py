"""Predefined jobs over a directory of Parquet extracts, each a function of `(spark, data_dir)`.

Jobs apply the library's components to the tables of `sources.extract.Extract`. Jobs that write output use a new
working directory and return the data read back from it. Each module has a companion `*_sql` module with the
equivalent DuckDB queries, named after the jobs in uppercase; the tests compare the two.
"""
