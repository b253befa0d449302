"""Ready-made jobs: each reads the raw tables of a data folder and returns its result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet table per input, and returns a lazy DataFrame. Jobs that must write
(reports, quarantine tables, stream sinks) write under the session's shared
checkpoint folder and return what they wrote.
"""
