"""Run folders and versioned tables on shared storage.

A job writes each step's result to its own folder; Spark's ``_SUCCESS``
marker is the step's commit.  A rerun or a resume after a stop reads the
committed steps back instead of computing them again, so nothing is
applied twice, and reading results back from storage cuts the lineage
between steps.  Paths go through the Hadoop file system, so the same code
works on local disks and cluster storage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def file_in_folder(spark: SparkSession, path: str) -> tuple[str, str] | None:
    """The folder and name of ``path`` if it is a single file, on any storage."""
    fs, p = _fs_path(spark, path)
    return (p.getParent().toString(), p.getName()) if fs.exists(p) and fs.getFileStatus(p).isFile() else None


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of the files at ``paths``."""
    found = []
    for path in paths:
        fs, p = _fs_path(spark, path)
        for status in fs.listStatus(p) if fs.exists(p) else []:
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()[:16]


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


class RunFolder:
    """The steps of one run, each committed once under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.computed: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def step(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The committed result of step ``name``, computing and writing it first if needed."""
        path = self.path(name)
        if not committed(self.spark, path):
            build().write.mode("overwrite").parquet(path)
            self.computed.append(name)
        return self.spark.read.parquet(path)


class VersionedTable:
    """A table whose every change is written as a new version folder.

    Readers take the newest committed version, so a change never
    overwrites the folder it reads from.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_names(self.spark, self.base):
            if name.startswith("v=") and committed(self.spark, f"{self.base}/{name}"):
                out.append(int(name[2:]))
        return sorted(out)

    def read(self, empty: DataFrame | None = None) -> DataFrame | None:
        v = self.versions()
        if not v:
            return empty
        return self.spark.read.parquet(f"{self.base}/v={v[-1]:06d}")

    def write(self, df: DataFrame) -> DataFrame:
        v = self.versions()
        nxt = (v[-1] + 1) if v else 1
        path = f"{self.base}/v={nxt:06d}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


class RunSeries:
    """The runs of one job that build on each other, each in a folder of its own.

    A run counts from the moment it is closed; the steps of a run that
    stopped before are taken up by the next one with the same parameters.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def closed(self) -> list[str]:
        """The folders of the closed runs, oldest first."""
        return [f"{self.base}/{name}" for name in list_names(self.spark, self.base)
                if name.startswith("run=") and committed(self.spark, f"{self.base}/{name}/closed")]

    def open(self, *params) -> RunFolder:
        digest = hashlib.sha1(repr(params).encode()).hexdigest()[:12]
        return RunFolder(self.spark, f"{self.base}/run={len(self.closed()) + 1:06d}-{digest}")

    def close(self, run: RunFolder) -> None:
        run.step("closed", lambda: self.spark.range(1))

    def last(self, step: str) -> DataFrame | None:
        """What the last closed run wrote in ``step``."""
        closed = self.closed()
        return self.spark.read.parquet(f"{closed[-1]}/{step}") if closed else None

    def all(self, step: str) -> DataFrame | None:
        """What all closed runs wrote in ``step``."""
        closed = self.closed()
        return self.spark.read.parquet(*[f"{folder}/{step}" for folder in closed]) if closed else None


class HashedTable:
    """A table in folders by a hash of its key; a change rewrites only the folders that it touches.

    The new content of these folders is written beside the table first, so a
    change that stops halfway is finished by whoever opens the table next.
    """

    def __init__(self, spark: SparkSession, base: str, key: str, folders: int = 64):
        self.spark = spark
        self.rows, self.changes = f"{base.rstrip('/')}/rows", f"{base.rstrip('/')}/changes"
        self.key = key
        self.folder = F.pmod(F.xxhash64(key), F.lit(folders)).cast("int")

    def _replace(self, change: str) -> None:
        (self.spark.read.parquet(f"{change}/rows").repartition("_folder").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_folder").parquet(self.rows))
        self.spark.range(1).write.mode("overwrite").parquet(f"{change}/done")

    def _stored(self) -> DataFrame | None:
        names = list_names(self.spark, self.changes)
        last = f"{self.changes}/{names[-1]}" if names else ""
        if last and committed(self.spark, f"{last}/rows") and not committed(self.spark, f"{last}/done"):
            self._replace(last)
        return self.spark.read.parquet(self.rows) if path_exists(self.spark, self.rows) else None

    def read(self) -> DataFrame | None:
        """All rows, or None if there never were any."""
        rows = self._stored()
        return rows.drop("_folder") if rows is not None else None

    def upsert(self, changes: DataFrame) -> None:
        """Put whole rows, one for each key, in the place of those with the same key."""
        new, old = changes.withColumn("_folder", self.folder), self._stored()
        if old is not None:
            touched = [row[0] for row in new.select("_folder").distinct().collect()]  # numbers below that of the folders
            new = new.unionByName(old.where(F.col("_folder").isin(touched)).join(changes.select(self.key), self.key, "left_anti"))
        change = f"{self.changes}/{len(list_names(self.spark, self.changes)) + 1:06d}"
        new.write.mode("overwrite").parquet(f"{change}/rows")
        self._replace(change)
        fs, path = _fs_path(self.spark, f"{change}/rows")
        fs.delete(path, True)
