"""Query plans over a data folder: each function takes (spark, data_dir)."""
