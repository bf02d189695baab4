"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

Each query module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, used as the reference in tests.
"""
