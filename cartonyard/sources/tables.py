"""Read the warehouse tables stored as Parquet under one root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "landed_files", "receipt_rows", "cartons", "stocktake_counts", "partner_serials",
    "partner_book", "plan_lines", "packing_rows", "scan_events", "consignee_book",
    "grouping_rules", "territories", "floor_lines", "scan_outs", "mailbox_pages",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


class Warehouse:
    """Lazy access to the tables under ``root`` as attributes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
