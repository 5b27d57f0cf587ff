"""Built-in queries: functions that take `(spark, data_dir)` and read a directory of Parquet tables.

Queries that write tables use a new scratch lakehouse, so running them leaves existing data
unchanged. To persist the tables, call the job in `plans` or `streaming` with your own lakehouse.

Where a query can be expressed in SQL, an adjacent `<NAME>_SQL` constant provides a simple reference
implementation in DuckDB's dialect. The tests compare each query against its reference SQL.
"""
