"""Building blocks of the streaming jobs.

Each micro-batch writes its outputs under ``micro_batch=N`` folders with
overwrite, so a batch replayed after a failure replaces its own earlier
output instead of adding to it.  Progress lives in the query checkpoint.
"""

from __future__ import annotations

import os

from cartonyard.plans.storage import file_in_folder, path_exists
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file or folder as a stream; new files become new micro-batches.

    A single file is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    single = file_in_folder(spark, path)
    if single:
        path, name = single
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the batch overwrites them."""
    df.write.mode("overwrite").parquet(os.path.join(folder, f"micro_batch={batch_id}"))


def read_batches(spark: SparkSession, folder: str, schema: StructType | str,
                 before: int | None = None) -> DataFrame:
    """All rows written by ``write_batch`` (optionally only earlier batches)."""
    full = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    full = StructType(list(full.fields) + [StructField("micro_batch", LongType())])
    if not path_exists(spark, folder):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(folder)
    if before is not None:
        df = df.filter(F.col("micro_batch") < before)
    return df


def batch_folders(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids written under ``folder`` by ``write_batch``, committed ones only."""
    from cartonyard.plans.storage import committed, list_names
    return sorted(int(n.split("=", 1)[1]) for n in list_names(spark, folder)
                  if n.startswith("micro_batch=") and committed(spark, f"{folder}/{n}"))


def run_to_end(query_builder, checkpoint: str):
    """Start a stream with ``availableNow``, wait until it has drained, and return it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
