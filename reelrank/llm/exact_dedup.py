"""Exact deduplication of a growing folder of texts with a stateful stream.

The stream keeps one state row per distinct text, on disk (RocksDB) and without
expiry: the text's SHA-256 digest, how many rows have it, and for the row that
stays its id and its content locator (file and row number).  State and progress
live in a shared folder, so a later run over the same folder reads new files
only, and a lost executor reloads its part of the state.

A digest that is already known is a hit.  The full texts of hits are compared
byte by byte; should two texts ever share a digest, they are grouped by the
text itself.

Defined cases: a null text equals the empty text.  Of equal texts the largest
id stays; null ids come last, and rows that repeat an id are told apart by
their locators, so exactly one row of a group stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import staged, text_of
from reelrank.sources.store import fresh_folder

#: Disk-backed state; without preallocation a small partition of it takes kilobytes, not megabytes.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _located(documents: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    text = text_of(text_col)
    return documents.select(
        digest(text).alias("digest"), text.alias("text"),
        F.struct(F.col(id_col).alias("id"), F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.row_index").alias("row")).alias("place"))


def update_state(spark: SparkSession, path: str, root: str, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Read what is new under ``path`` into the state at ``root``; return the state.

    (digest, size, keep): keep is the locator (id, file, row) of the row that stays.
    """
    path = path.rstrip("/")
    # a stream takes a folder or a pattern; this pattern matches just the path, which may be one file
    source = spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
    state = (_located(source, id_col, text_col, digest).groupBy("digest")
             .agg(F.count("*").alias("size"), F.max("place").alias("keep")))

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/state/batch={batch}")

    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = (state.writeStream.outputMode("update").foreachBatch(save)
                 .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    latest = (spark.read.parquet(f"{root}/state").groupBy("digest")
              .agg(F.max_by(F.struct("size", "keep"), "batch").alias("last")).select("digest", "last.*"))
    return staged(latest, "exact-dedup-state")


def _differing(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Digests whose texts are not all the same bytes; texts meet once per task before the shuffle."""
    hits = rows.join(state.where("size > 1").select("digest"), "digest", "left_semi")
    return (hits.groupBy(F.concat(F.lit("="), "digest").alias("known"))
            .agg(F.min("text").alias("least"), F.max("text").alias("most"))
            .where("least <> most").select(F.expr("substring(known, 2)").alias("digest")))


def exact_copies(spark: SparkSession, path: str, root: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(id, keep_id, group_size, kept, digest) for every row under ``path``.

    ``root`` holds the state between runs; without it the state is made anew.
    """
    root = root or fresh_folder(spark, "exact-dedup")
    state = update_state(spark, path, root, id_col, text_col, digest)
    rows = _located(spark.read.parquet(path), id_col, text_col, digest)
    _differing(rows, state).write.mode("overwrite").parquet(f"{root}/differing")
    differing = spark.read.parquet(f"{root}/differing")
    result = rows.select("digest", "place").join(state, "digest")
    if not differing.isEmpty():
        mixed = rows.join(differing, "digest", "left_semi")
        by_text = mixed.groupBy("digest", "text").agg(F.count("*").alias("size"), F.max("place").alias("keep"))
        result = (result.join(differing, "digest", "left_anti")
                  .unionByName(mixed.join(by_text, ["digest", "text"]).drop("text")))
    return result.select(F.col("place.id").alias("id"), F.col("keep.id").alias("keep_id"),
                         F.col("size").alias("group_size"),
                         F.col("place").eqNullSafe(F.col("keep")).alias("kept"), "digest")
