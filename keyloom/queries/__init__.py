"""Queries that run the jobs on a directory of standard tables (see ``sources.tables``).

Every query takes ``(spark, data_dir)``, reads its input tables in full, writes any output files to
a new scratch directory and returns its result as a DataFrame. Queries with exact results have a
``*_SQL`` constant next to them with the equivalent DuckDB SQL, and the tests compare the two.
"""
