"""Whole jobs: each reads its input tables from a folder, runs the operators
and writes what the job is meant to keep.  Every job takes ``(spark, base_dir)``,
where ``base_dir`` holds one ``<table>.parquet`` per input table."""
