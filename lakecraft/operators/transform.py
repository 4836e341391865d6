"""Rows piped through external commands, and named session functions.

``transform`` uses Spark SQL's script transformation: each task starts the
command once and streams its rows through it as tab-separated text (NULL as
``\\N``), reading the printed lines back under a declared schema. The row
format is spelled out on both sides because the default separator differs
between sessions with and without Hive support.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakecraft.workspace import new_table_name

_TAB_FORMAT = (
    "ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t' LINES TERMINATED BY '\\n' "
    "NULL DEFINED AS '\\\\N'"
)


def _quote(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def transform(df: DataFrame, columns: Sequence[str], command: str, output_ddl: str) -> DataFrame:
    """Pipe ``columns`` of ``df`` through ``command``; parse its output as ``output_ddl``."""
    spark = df.sparkSession
    view = new_table_name("transform_in")
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in columns)
    return spark.sql(
        f"SELECT TRANSFORM({cols}) {_TAB_FORMAT} USING {_quote(command)} "
        f"AS ({output_ddl}) {_TAB_FORMAT} FROM {view}"
    )


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> str:
    """Create a session-scoped SQL function (inlined into plans, no Python)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return name
