"""Typed readers and writers: table snapshots, CSV reports, sales text, JDBC, sinks."""
