"""Predefined queries: functions of ``(spark, data_dir)`` that return a DataFrame.

``data_dir`` is a directory of Parquet tables, such as ``raw_patients.parquet`` and
``concept.parquet``, or a loaded raw layer. Each query runs operators or a job on those tables with
example parameters; job output is written to the session's scratch directory. To set the parameters
or persist the output, call the operator or job directly.

Each query's ``.sql`` file is an independent reference implementation in DuckDB SQL. The tests
compare the two results.
"""
