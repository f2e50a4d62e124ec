"""Jobs that bind a folder of table snapshots to the operators and publish their results.

Every public function here takes ``(spark, tables_dir)`` (plus output folders for jobs
that write) and returns a DataFrame; it reads whole tables, never samples.
"""
