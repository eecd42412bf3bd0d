"""Named queries that each run one job on a directory of Parquet tables and return its result.

Every query takes ``(spark, sf_dir)``. Where the result can be expressed in plain SQL, a DuckDB
reference query is defined alongside it and the tests compare the two.
"""
