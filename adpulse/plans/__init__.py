"""Runnable jobs over a folder of named tables.

Each job takes a session and the folder holding the tables
(``<folder>/ad_log.parquet`` and so on), reads what it needs and returns the
result DataFrame; jobs with a sink write to a new folder and return what they
read back.
"""
