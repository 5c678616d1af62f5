"""Named queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. If the underlying job reads files
or a stream, the query first exports the table, unchanged, in the job's input format. Job output is
written to the scratch directory; call the job directly to choose the paths.

Each query module has a matching ``*_sql`` module with reference implementations in DuckDB SQL,
where SQL can express them. The tests compare the two.
"""
