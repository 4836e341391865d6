"""Table maintenance: guarded overwrites, partitioned writes, catalog tables.

Partitioned writes bind columns by name and use a REBALANCE hint on the
partition columns, so each directory gets few, evenly sized files and a hot
partition value is split over several tasks by adaptive execution instead of
landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecraft.workspace import new_table_name


class OverwriteOwnInputError(RuntimeError):
    """The target of an overwrite holds files that the query reads."""


def _qualified(spark: SparkSession, location: str, escaped: bool) -> tuple[str, str | None, str]:
    """(scheme, authority, path) of a location on its own or the default file system; ``escaped`` for URIs."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(location) if escaped else location)
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return uri.getScheme(), uri.getAuthority(), uri.getPath().rstrip("/")


def guard_overwrite(df: DataFrame, target: str) -> None:
    """Refuse, before anything is deleted, a target that holds ``df``'s input."""
    spark = df.sparkSession
    *store, folder = _qualified(spark, target, False)
    for f in df.inputFiles():
        *own, path = _qualified(spark, f, True)
        if own == store and (path + "/").startswith(folder + "/"):
            raise OverwriteOwnInputError(
                f"refusing to overwrite {target}: it holds input file {f}"
            )


def overwrite(df: DataFrame, target: str, fmt: str = "parquet", **options) -> None:
    """Replace the content at ``target`` with ``df`` (guarded against self-overwrite)."""
    guard_overwrite(df, target)
    df.write.format(fmt).options(**options).mode("overwrite").save(target)


def bind_by_name(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` by name; fail on any missing or extra column."""
    have = list(df.columns)
    missing = [c for c in columns if c not in have]
    extra = [c for c in have if c not in columns]
    if missing or extra:
        raise ValueError(f"columns do not match the table: missing {missing}, extra {extra}")
    return df.select(*columns)


def partitioned_layout(columns: Sequence[str], partition_by: Sequence[str]) -> list[str]:
    """Table column order: data columns, then the partition columns in order."""
    return [c for c in columns if c not in partition_by] + list(partition_by)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    columns: Sequence[str] | None = None,
    fmt: str = "parquet",
    mode: str = "append",
    **options,
) -> None:
    """Write ``df`` under one ``col=value`` directory level per partition column."""
    layout = partitioned_layout(columns or df.columns, partition_by)
    bound = bind_by_name(df, layout)
    (
        bound.hint("rebalance", *partition_by)
        .write.format(fmt)
        .options(**options)
        .mode(mode)
        .partitionBy(*partition_by)
        .save(path)
    )


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet"
) -> DataFrame:
    """Read a partitioned folder with a declared schema (no type inference)."""
    return spark.read.format(fmt).schema(schema).load(path)


def create_external_table(
    spark: SparkSession,
    name: str,
    schema_ddl: str,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    replace: bool = True,
) -> str:
    """Declare an external table over ``path``; dropping it keeps the files."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING {fmt}{parts} LOCATION '{path}'"
    )
    return name


def schema_ddl(schema: StructType) -> str:
    """Column list of a CREATE TABLE statement for ``schema``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register partition directories written outside the table (idempotent)."""
    spark.catalog.recoverPartitions(table)


def drop_partition(spark: SparkSession, table: str, spec: dict[str, str]) -> None:
    """Drop one partition's rows; no error if the partition does not exist."""
    cond = ", ".join(f"{k} = '{_sql_str(v)}'" for k, v in spec.items())
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({cond})")


def _sql_str(v: str) -> str:
    return str(v).replace("\\", "\\\\").replace("'", "\\'")


def table_location(spark: SparkSession, name: str) -> str:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"table {name} has no location")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one data file (a listing, no content read)."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.format("binaryFile").load(path).select("path").limit(1).count() > 0
    except AnalysisException:
        return False


def reload_table(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None) -> None:
    """Drop ``name`` if it exists and create it again holding ``df``.

    Without ``path`` the table is managed: it owns its files and a drop
    deletes them. With ``path`` it is external: a drop leaves the files.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer = df.write.format(fmt)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def insert_values(spark: SparkSession, table: str, rows) -> None:
    """Append literal rows, given in the table's column order, to a catalog table.

    Values are checked against the table's declared types (a VARCHAR(n)
    column refuses longer text).
    """
    schema = spark.table(table).schema
    names = ", ".join(f"`{f.name}`" for f in schema.fields)
    view = new_table_name("values")
    spark.createDataFrame(list(rows), schema).createOrReplaceTempView(view)
    spark.sql(f"INSERT INTO {table} ({names}) SELECT {names} FROM {view}")


def materialize(df: DataFrame, view: str | None = None) -> DataFrame:
    """Compute ``df`` once, store it reliably and name it for the session.

    The rows are written to the checkpoint folder, so later reads (even
    after an executor is lost) see exactly the same rows and never recompute
    random picks.
    """
    stored = df.checkpoint(eager=True)
    name = view or new_table_name("session")
    stored.createOrReplaceTempView(name)
    return stored.sparkSession.table(name)


def count_partitions(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Row count per partition key combination."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
