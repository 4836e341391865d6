"""Complete jobs over the lake's tables; each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the tables as ``<name>.parquet``.
"""
