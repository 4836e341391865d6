"""Delimited text under a declared schema, with Hive's plain text rules.

Quotes are ordinary characters, every separator splits (so a quoted comma
shifts later fields), missing fields are NULL, extra fields are dropped,
``\\N`` is NULL, strings keep their exact text and an empty field is the
empty string. A typed field that is not a clean literal of its type is
NULL. Parsing is plain column arithmetic on ``split`` arrays, so it stays in
generated JVM code.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecraft.sources.lines import strip_cr

Columns = Sequence[tuple[str, str]]

# The airport register export: a numeric id, then 17 strings.
AIRPORT_COLUMNS: Columns = [
    ("id", "bigint"),
    ("ident", "string"),
    ("type", "string"),
    ("name", "string"),
    ("latitude_deg", "string"),
    ("longitude_deg", "string"),
    ("elevation_ft", "string"),
    ("continent", "string"),
    ("iso_country", "string"),
    ("iso_region", "string"),
    ("municipality", "string"),
    ("scheduled_service", "string"),
    ("gps_code", "string"),
    ("iata_code", "string"),
    ("local_code", "string"),
    ("home_link", "string"),
    ("wikipedia_link", "string"),
    ("keywords", "string"),
]

# Taxi pickups as dispatch bases deliver them.
PICKUP_COLUMNS: Columns = [
    ("dispatching_base_num", "string"),
    ("pickup_date", "timestamp_ntz"),
    ("affiliated_base_num", "string"),
    ("locationid", "int"),
]

# Pipe-delimited integer pairs.
PAIR_COLUMNS: Columns = [("col_1", "int"), ("col_2", "int")]

NULL_TOKEN = "\\N"
_INTEGER = r"\A[+-]?[0-9]+\z"
_TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


_TYPES = {
    "string": T.StringType,
    "bigint": T.LongType,
    "int": T.IntegerType,
    "smallint": T.ShortType,
    "tinyint": T.ByteType,
    "double": T.DoubleType,
    "float": T.FloatType,
    "date": T.DateType,
    "timestamp": T.TimestampType,
    "timestamp_ntz": T.TimestampNTZType,
    "boolean": T.BooleanType,
}


def schema_of(columns: Columns) -> T.StructType:
    """A StructType for (name, type) pairs; needs no running session."""
    return T.StructType([T.StructField(n, _TYPES[t.lower()]()) for n, t in columns])


def ddl(columns: Columns) -> str:
    """The schema as a DDL string, e.g. ``id BIGINT, name STRING``."""
    return ", ".join(f"`{n}` {t.upper()}" for n, t in columns)


def split_fields(line: Column, sep: str) -> Column:
    """All fields of a line, splitting on every ``sep`` (quotes are data)."""
    return F.split(strip_cr(line), re.escape(sep), -1)


def typed_field(raw: Column, type_name: str) -> Column:
    """Convert one raw field; anything but a clean literal of the type is NULL."""
    value = F.when(raw != F.lit(NULL_TOKEN), raw)
    t = type_name.lower()
    if t == "string":
        return value
    if t in ("bigint", "int", "smallint", "tinyint"):
        return F.when(value.rlike(_INTEGER), _try_cast(value, t))
    if t in ("timestamp_ntz", "timestamp"):
        return F.when(value.rlike(_TIMESTAMP), _try_cast(value, t))
    if t in ("double", "float") or t.startswith("decimal"):
        return F.when(value.rlike(_DECIMAL), _try_cast(value, t))
    if t == "date":
        return F.when(value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), _try_cast(value, t))
    return _try_cast(value, t)


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def parse_fields(fields: Column, columns: Columns) -> list[Column]:
    """One typed column per declared column, by position in ``fields``."""
    return [
        typed_field(F.get(fields, i), t).alias(n) for i, (n, t) in enumerate(columns)
    ]


def parse_delimited(
    lines: DataFrame,
    columns: Columns,
    sep: str,
    header: bool,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Typed rows from a (path, line_no, line) table of landed files.

    With ``header`` the first line of every file is dropped, header or not.
    ``keep`` names input columns to carry along, such as ``path``.
    """
    src = lines.where(F.col("line_no") > 1) if header else lines
    fields = split_fields(F.col("line"), sep)
    return src.select(*keep, *parse_fields(fields, columns))


def line_verdict(line: Column, line_no: Column, columns: Columns, sep: str, header: bool) -> Column:
    """Verdict of one landed line: skipped, short, long, bad or clean.

    ``bad`` means the field count is right but a non-empty typed field other
    than ``\\N`` fails to parse; a blank line is short.
    """
    fields = split_fields(line, sep)
    n = F.size(fields)
    bad = F.lit(False)
    for i, (_, t) in enumerate(columns):
        if t.lower() == "string":
            continue
        raw = F.get(fields, i)
        bad = bad | ((raw != F.lit("")) & (raw != F.lit(NULL_TOKEN)) & typed_field(raw, t).isNull())
    declared = len(columns)
    return (
        F.when(F.lit(header) & (line_no == 1), "skipped")
        .when(n < declared, "short")
        .when(n > declared, "long")
        .when(bad, "bad")
        .otherwise("clean")
    )


def classify_lines(lines: DataFrame, columns: Columns, sep: str, header: bool) -> DataFrame:
    """Each landed line of one kind of file with its ``verdict``."""
    return lines.withColumn("verdict", line_verdict(F.col("line"), F.col("line_no"), columns, sep, header))
