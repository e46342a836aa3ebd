"""Writers: partitioned JSON, report text, database tables and merged stores."""
