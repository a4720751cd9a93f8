"""Where jobs write, and how they replace tables safely.

``work_root`` is the shared folder a cluster names in ``spark.checkpoint.dir``
(or an explicit ``reelrank.store.root`` setting).  Jobs write their tables
under a store root given by the caller.

``KeyedTable`` keeps tables that small batches change.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, checkpoints and lineage cuts."""
    for key in ("reelrank.store.root", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) "
                       "or reelrank.store.root")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/reelrank/{label}/{uuid.uuid4().hex}"


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None where its path does not exist; every other failure is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def overwrite_parquet(df: DataFrame, path: str, partition_by=None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder and read it back, for results that several later steps use."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_clustered(df: DataFrame, path: str, keys, files: int | None = None) -> None:
    """Write a table range-partitioned and sorted by ``keys``.

    Each output file then covers a narrow key range and its row groups carry
    tight min/max statistics, so a lookup of one key skips the other files and
    row groups.  Further keys split a first key that has very many rows.  The number of files follows ``spark.sql.shuffle.partitions``
    unless given.
    """
    keys = list(keys)
    laid_out = df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    laid_out.sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Name a checkpoint folder under the work root unless the session has one."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/reelrank/rdd-checkpoints")


def checkpoint_cut(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's checkpoint folder."""
    ensure_checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


class KeyedTable:
    """A table changed by writing only the changed rows, as plain Parquet.

    Every write has a folder of its own and then a line in ``finished``, which numbers
    it; ``read`` takes the newest row of each key from the finished writes.  A small
    change thus costs its own rows only, and readers never see a part of a write.
    ``run`` names the writer (a stream gives its query id) and ``batch`` its write: one
    that is delivered again changes nothing, and a new run never touches the files of
    another.  A table has one writer at a time.

    ``whole`` marks a write that replaces all earlier ones.  ``compact`` makes one now
    and then, so that reading stays cheap.
    """

    def __init__(self, spark: SparkSession, path: str, *keys: str):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), keys

    def _finished(self) -> list:
        """(number, run, batch, whole) of the writes since the last whole one, oldest first."""
        log = read_if_present(lambda: self.spark.read.schema("number long, run string, batch long, whole boolean")
                              .json(f"{self.path}/finished"))
        if log is None:
            return []
        start = F.lit(log.where("whole").agg(F.max("number")).first()[0] or 0)
        return log.where(F.col("number") >= start).sort("number").collect()

    def put(self, rows: DataFrame, run: str, batch: int = 0, whole: bool = False) -> None:
        """Write ``rows`` unless this batch of this run is finished already.  ``read`` expects one row for each key."""
        finished = self._finished()
        if any((w["run"], w["batch"]) == (run, batch) for w in finished):
            return
        number = finished[-1]["number"] + 1 if finished else 1
        rows.withColumn("_write", F.lit(number)).write.mode("overwrite").parquet(self._folder(run, batch))
        (self.spark.createDataFrame([(number, run, batch, whole)], "number long, run string, batch long, whole boolean")
         .coalesce(1).write.mode("append").json(f"{self.path}/finished"))

    def _folder(self, run: str, batch: int) -> str:
        return f"{self.path}/rows/run={run}/batch={batch}"

    def rows(self) -> DataFrame | None:
        """All rows of the finished writes, with the number of their write in ``_write``; None before the first."""
        folders = [self._folder(w["run"], w["batch"]) for w in self._finished()]
        return self.spark.read.parquet(*folders) if folders else None

    def read(self) -> DataFrame:
        """The newest row of each key."""
        rows = self.rows()
        if rows is None:
            raise FileNotFoundError(f"nothing was written to {self.path} yet")
        columns = [c for c in rows.columns if c != "_write"]
        newest = F.max_by(F.struct(*columns), "_write").alias("row")
        return rows.groupBy(*(F.col(k).alias(f"_{k}") for k in self.keys)).agg(newest).select("row.*")

    def compact(self) -> None:
        self.put(self.read(), f"compacted-{uuid.uuid4().hex}", whole=True)
