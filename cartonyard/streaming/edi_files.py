"""Continuous load of landed EDI files.

Each micro-batch loads its new files with :func:`cartonyard.sources.edi.load_edi_files`
against the register of names loaded by earlier batches, writes records,
rejects and the per-file report under its batch id, and writes its
register entries last.  A batch replayed after a stop reads only the
register of earlier batches, so it reloads exactly what it loaded before
and overwrites its own output: nothing is loaded twice or lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartonyard.plans.storage import path_exists
from cartonyard.sources import edi
from cartonyard.streaming.common import read_batches, read_stream, run_to_end, write_batch

REGISTER_SCHEMA = "file_name string, path string"
REPORT_SCHEMA = ("path string, file_name string, file_type string, factory string, batch_id string, "
                 "records bigint, accepted bigint, rejected bigint, loaded boolean")


def stream_edi_files(spark: SparkSession, files_path: str, state: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Load files as they land; returns the per-file report over all batches."""
    schema = spark.read.parquet(files_path).schema
    dirs = {k: os.path.join(state, k) for k in ("register", "report", "plans", "receipts", "rejects")}

    def load(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, dirs["register"], REGISTER_SCHEMA, before=batch_id)
        report, plans, receipts, rejects = edi.load_edi_files(batch, earlier)
        write_batch(plans, dirs["plans"], batch_id)
        write_batch(receipts, dirs["receipts"], batch_id)
        write_batch(rejects, dirs["rejects"], batch_id)
        write_batch(report, dirs["report"], batch_id)
        write_batch(report.filter("loaded").select("file_name", "path"), dirs["register"], batch_id)

    stream = read_stream(spark, files_path, schema, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(load), os.path.join(state, "checkpoint"))
    return read_batches(spark, dirs["report"], REPORT_SCHEMA).drop("micro_batch")


def loaded_tables(spark: SparkSession, state: str) -> dict[str, DataFrame]:
    """The record and reject tables written by :func:`stream_edi_files`."""
    return {k: spark.read.parquet(os.path.join(state, k)).drop("micro_batch")
            for k in ("plans", "receipts", "rejects") if path_exists(spark, os.path.join(state, k))}
