"""Generated numbers longer than their usual width keep all digits, and notes on storage paths."""

import os

from pyspark.sql import functions as F

from cartonyard.functions.rules import numbered
from cartonyard.streaming.common import read_batches, write_batch


def test_numbers_are_padded_and_never_cut(spark):
    rows = spark.createDataFrame([(7,), (100,), (1000,), (None,)], "n long").select(numbered(F.col("n"), 3)).collect()
    assert [r[0] for r in rows] == ["007", "100", "1000", None]


def test_batches_are_read_back_from_every_form_of_path(spark, scratch):
    write_batch(spark.range(4), os.path.join(scratch, "rows"), 0)
    for prefix in ("", "file:", "file://"):
        assert read_batches(spark, f"{prefix}{scratch}/rows", "id long").count() == 4
        assert read_batches(spark, f"{prefix}{scratch}/none", "id long").count() == 0
