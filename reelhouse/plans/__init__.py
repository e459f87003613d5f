"""Named jobs. Each takes ``(spark, tables_dir)`` plus parameters with defaults."""
