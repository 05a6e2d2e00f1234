"""End-to-end jobs over the project's tables, each a function of (spark, data_dir)."""
