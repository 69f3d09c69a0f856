"""JSON messages: rows to messages for the floor and partner services, and
nested messages back to flat rows.

Both directions are built-in JSON expressions, so they run inside the
JVM on every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def to_messages(df: DataFrame, key: str, columns: list[str] | None = None, as_array_by: str | None = None) -> DataFrame:
    """One JSON object per row under ``key``, or one JSON array per ``as_array_by`` value.

    NULL fields are written as ``null`` so every message has the same keys.
    An array message holds one group's rows in sorted order, so
    ``as_array_by`` should be a small natural group (a receipt's events),
    never a key that may hold a large share of the rows.
    """
    cols = columns or df.columns
    body = F.struct(*cols)
    if as_array_by is None:
        return df.select(F.col(key), F.to_json(body, {"ignoreNullFields": "false"}).alias("message"))
    grouped = df.groupBy(as_array_by).agg(F.array_sort(F.collect_list(body)).alias("_items"))
    return grouped.select(F.col(as_array_by).alias(key),
                          F.to_json("_items", {"ignoreNullFields": "false"}).alias("message"))


def from_messages(df: DataFrame, schema: StructType | str, column: str = "message",
                  explode: str | None = None) -> DataFrame:
    """Parse JSON ``column`` with ``schema`` and flatten it to columns.

    ``explode`` names an array field whose items become rows, each keeping
    the outer fields; a message that does not parse gives NULL fields.
    Other columns of ``df`` are kept unless a parsed field has their name.
    """
    full = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    outer = [f.name for f in full.fields if f.name != explode]
    inner = []
    if explode is not None:
        item = full[explode].dataType
        if not (isinstance(item, ArrayType) and isinstance(item.elementType, StructType)):
            raise ValueError(f"{explode} must be an array of objects")
        inner = [f.name for f in item.elementType.fields]
    keep = [c for c in df.columns if c != column and c not in outer and c not in inner]
    parsed = df.select(*keep, F.from_json(column, full).alias("_m"))
    if explode is None:
        return parsed.select(*keep, *[F.col(f"_m.{n}").alias(n) for n in outer])
    rows = parsed.select(*keep, *[F.col(f"_m.{n}").alias(n) for n in outer],
                         F.explode_outer(f"_m.{explode}").alias("_item"))
    return rows.select(*keep, *outer, *[F.col(f"_item.{n}").alias(n) for n in inner])
