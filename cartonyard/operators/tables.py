"""Table maintenance: gapless numbering, upserts, inserts of new keys, deletes.

The warehouse tables change by "look up, then insert or update".  Here each
change returns a new DataFrame; jobs write it to a new snapshot folder.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartonyard.session import checkpoint_root


def _asc(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` over all shuffle partitions, however small it is, before a step that makes many rows of each."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _sizes_before(sizes: DataFrame, group: list[str]) -> DataFrame:
    """``sizes`` with ``_offset``: the sum of ``_size`` over all groups before, in two levels.

    The groups are written in sorted ranges.  Each range is summed up on its
    own, and starts from the totals of the ranges before it.
    """
    checkpoint_root(sizes.sparkSession)
    ranges = sizes.repartitionByRange(*_asc(group)).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = sorted(ranges.groupBy("_range").agg(F.sum("_size")).collect())  # one row for each range
    starts = accumulate((size for _, size in totals), initial=0)
    start = F.create_map(*[F.lit(x) for (at, _), before in zip(totals, starts) for x in (at, int(before))]) if totals else None
    run = Window.partitionBy("_range").orderBy(*_asc(group)).rowsBetween(Window.unboundedPreceding, -1)
    first = start[F.col("_range")] if totals else F.lit(0)
    return ranges.select(*group, (first + F.coalesce(F.sum("_size").over(run), F.lit(0))).alias("_offset"))


def number_rows(df: DataFrame, name: str, order: list[str], group: list[str],
                partition: list[str] | None = None, start: int | Column = 1,
                weight: str | None = None) -> DataFrame:
    """Gapless numbers in ``order`` without a single-task window over the rows.

    ``group`` is a leading part of ``order`` that splits the rows into
    groups numbered independently; each group's offset comes from a running
    sum over one row per group, itself split into ranges.  ``partition`` restarts the numbering (for
    example per day or per prefix).  ``weight`` names a column of counts when
    a row stands for several consecutive numbers; the row then gets the first.
    NULLs sort last.
    """
    partition = partition or []
    assert order[: len(group)] == group, "group must lead the order"
    rest = order[len(group):]
    keys = partition + group
    w = F.col(weight) if weight else F.lit(1)
    sizes = df.groupBy(*keys).agg(F.sum(w).alias("_size"))
    if partition:
        run = Window.partitionBy(*partition).orderBy(*_asc(group)).rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.select(*keys, F.coalesce(F.sum("_size").over(run), F.lit(0)).alias("_offset"))
    else:
        offsets = _sizes_before(sizes, group)
    inner = Window.partitionBy(*keys).orderBy(*_asc(rest)) if rest else None
    if weight:
        within = (F.coalesce(F.sum(w).over(inner.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                  if inner is not None else F.lit(0))
    else:
        within = F.row_number().over(inner) - 1 if inner is not None else F.lit(0)
    numbered = df.withColumn("_within", within)
    joined = numbered.join(offsets, [numbered[k].eqNullSafe(offsets[k]) for k in keys], "inner")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return joined.select(
        *[numbered[c] for c in df.columns],
        (start_col + offsets["_offset"] + numbered["_within"]).cast("bigint").alias(name),
    )


def upsert(target: DataFrame, source: DataFrame, keys: list[str], update_cols: list[str],
           order: list[str] | None = None) -> DataFrame:
    """Insert new keys whole; for known keys change only ``update_cols``.

    Repeats of a key in ``source`` apply in ``order``, so the last one wins.
    A matched flag (not ``coalesce``) decides, so an update can set NULL.
    """
    src = source
    if order:
        last = F.max_by(F.struct(*[c for c in source.columns if c not in keys]), F.struct(*order))
        src = source.groupBy(*keys).agg(last.alias("_v")).select(*keys, "_v.*")
    t = target.withColumn("_t", F.lit(True))
    s = src.withColumn("_s", F.lit(True))
    joined = t.alias("t").join(s.alias("s"), keys, "full_outer")
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in update_cols and c in src.columns:
            cols.append(F.when(F.col("s._s"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in src.columns:
            cols.append(F.when(F.col("t._t"), F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    return joined.select(*cols)


def backfill(target: DataFrame, source: DataFrame, on: list[str], columns: list[str],
             where: Column | None = None, only_missing: bool = False) -> DataFrame:
    """Update-from-join: set ``columns`` of ``target`` rows from the matching ``source`` row.

    ``source`` should hold one row per key of ``on``; repeats of a key are
    folded to their greatest row, so a repeated key never multiplies
    target rows and the result does not depend on row order.  ``where`` limits which target rows change; ``only_missing``
    fills only NULL values.  Rows without a match keep their values, and
    so does a matched row whose source value is NULL when ``only_missing``
    is set.
    """
    src = (source.groupBy(*on).agg(F.max(F.struct(*columns)).alias("_src"))
           .select(*on, *[F.col(f"_src.{c}").alias(f"_src_{c}") for c in columns], F.lit(True).alias("_matched")))
    j = target.join(src, on, "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    out = []
    for c in target.columns:
        if c in columns:
            new = F.col(f"_src_{c}")
            if only_missing:
                new = F.coalesce(F.col(c), new)
            out.append(F.when(hit, new).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)
