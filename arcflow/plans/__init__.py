"""Named end-to-end jobs.

Every job is a function ``(spark, data_dir, **params)`` that reads the tables
it needs from ``data_dir`` (one ``<table>.parquet`` per table) and returns a
DataFrame.  Jobs that write files put them in a fresh folder under the
session's checkpoint folder unless a folder is passed in.
"""
