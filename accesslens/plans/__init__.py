"""Reports and end-to-end jobs, one function per report taking (spark, data_dir)."""
