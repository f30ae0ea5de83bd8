"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the named input tables (see ``sources.datasets``). Queries write only to
temporary storage. Each module has a matching ``*_sql`` module with an independent reference
implementation in DuckDB SQL, and the tests compare their results.
"""
