"""Jobs: one function per result, each taking (spark, data_dir)."""
