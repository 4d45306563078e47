"""Predefined analyses that run on a data directory with default settings.

Each takes `(spark, data_dir)` and returns a DataFrame; see `folder` for the directory layout.
Intermediate tables are written to a new directory in the shared scratch space. To customize
the output path or the settings, call the job in `formbook.plans` directly.

Each query module has a matching `_sql` module with reference implementations in DuckDB SQL,
written for clarity rather than scale. The tests compare the results of the two.
"""
