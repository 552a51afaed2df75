"""End-to-end jobs over the house-listing tables.

Every job takes ``(spark, data_dir)``: ``data_dir`` is the folder holding one
Parquet file per table.  Jobs return lazy DataFrames; jobs that must write
(tables, files, stores) write below ``spark.checkpoint.dir`` and return a
DataFrame reading what they wrote.
"""
