"""Ready-made results with the default settings.

Each query takes a session and a folder of Parquet tables, and returns a DataFrame. A query that
runs a job lets it write below the session's checkpoint folder; call the job in ``plans`` or
``streaming`` to choose the output folder or other settings. Where plain SQL can state a query's
result, ``sql/`` holds that statement.
"""
