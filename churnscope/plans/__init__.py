"""Ready-to-run reports and jobs over a folder of tables.

Each function takes a session and a folder holding ``activity_log.parquet``,
``activity_update.parquet`` and ``feature_export.parquet`` and returns a lazy
DataFrame. Jobs that write output do so below the session's shared
checkpoint folder (see :mod:`churnscope.session`) unless given paths.
"""
