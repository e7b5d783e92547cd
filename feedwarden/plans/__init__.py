"""Whole jobs over an input folder: each function takes (spark, data_dir) and returns a DataFrame."""
