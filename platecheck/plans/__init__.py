"""Composed jobs.  Each public function takes ``(spark, tables_dir)``, reads
the landing tables in that folder and returns a DataFrame."""
