"""Reports on the standard tables. Each takes (spark, data_dir) and returns a DataFrame."""
