"""Jobs and reports, with one package per domain.

Functions that take a `Lake` write their tables to it and are safe to rerun. Functions that take `(spark, data_dir)`
are self-contained queries over a directory of Parquet datasets, and use a scratch lake for any intermediate tables.
Each package's `expected_sql` module defines the same results in DuckDB SQL, and the tests compare the two.
"""
