"""adpulse: Spark jobs for mobile-advertising bid logs.

Ingest raw log lines into the typed 85-column ad log, report funnel and spend
measures by location and app, build weighted tag profiles per user, merge
device identifiers into people with connected components, keep daily profile
and dictionary stores, and consume the log topic as a stream.  Jobs live in
``adpulse.plans`` and take ``(spark, tables_dir)``; the operators they are
built from take and return DataFrames.
"""

__version__ = "0.1.0"
