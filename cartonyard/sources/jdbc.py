"""Operational database tables through Spark's JDBC source.

Reads split the table into ranges of a numeric or date column so every
task fetches its own slice; writes batch inserts per partition and can
truncate instead of dropping a table.  Credentials come from the caller
(for example a secret the cluster provides), never from this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_read_options(url: str, table: str, partition_column: str | None = None, lower=None, upper=None,
                      partitions: int = 1, fetch_size: int = 10000, **extra: str) -> dict[str, str]:
    """Reader options for one table; a partition column needs both bounds.

    The bounds only set the range split; rows outside them are still read
    by the first and last task.
    """
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size), **{k: str(v) for k, v in extra.items()}}
    if partition_column is not None:
        if lower is None or upper is None or partitions < 1:
            raise ValueError("a partition column needs lower and upper bounds and at least one partition")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower), "upperBound": str(upper),
                     "numPartitions": str(partitions)})
    return opts


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None, lower=None,
               upper=None, partitions: int = 1, **extra: str) -> DataFrame:
    """A database table (or a ``(SELECT ...) t`` subquery) as a DataFrame."""
    opts = jdbc_read_options(url, table, partition_column, lower, upper, partitions, **extra)
    return spark.read.format("jdbc").options(**opts).load()


def jdbc_write_options(url: str, table: str, batch_size: int = 5000, truncate: bool = True,
                       **extra: str) -> dict[str, str]:
    """Writer options: batched inserts, truncate rather than drop on overwrite."""
    return {"url": url, "dbtable": table, "batchsize": str(batch_size), "truncate": str(truncate).lower(),
            **{k: str(v) for k, v in extra.items()}}


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", connections: int | None = None,
                **extra: str) -> None:
    """Write ``df`` to a database table; ``connections`` caps the parallel writers.

    A database takes far fewer concurrent writers than a cluster has tasks,
    so the rows are coalesced to ``connections`` partitions first.
    """
    out = df.coalesce(connections) if connections else df
    out.write.format("jdbc").options(**jdbc_write_options(url, table, **extra)).mode(mode).save()
