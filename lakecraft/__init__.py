"""Spark-native jobs for everyday data-lake work.

Reading landed delimited files under a declared schema, converting and
comparing storage formats, maintaining partitioned tables, ranking and
sampling, last-write-wins and versioned-cell tables, text cleaning and
batching, file-set reports, script transforms and incremental ingestion.
Every job takes and returns Spark DataFrames; nothing is gathered on the
driver beyond single-row parameters and per-file metadata.
"""

__version__ = "0.1.0"
