"""End-to-end jobs over a folder of input tables.

Each ``*_job(spark, tables_dir)`` reads the raw tables it needs from
``tables_dir``, runs its operators and returns the result DataFrame.  Jobs
that keep a table (the current ratings, quarantine, recommendation lists,
models) write it under the session's shared checkpoint folder and return the
written table.
"""
