"""Named queries over a directory of tables, each called as `query(spark, data_dir)`.

Queries only connect tables to operators. Each module has a companion `*_sql.py` with an independent
DuckDB SQL implementation that the tests use as a reference.
"""
