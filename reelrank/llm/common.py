"""Helpers shared by the corpus operators: staging, row identity, null-safe joins, ranks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.sources.store import fresh_folder

#: The white space that separates words and pads lines: space and \t \n \v \f \r.
SPACES = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor costs a re-read and never a recomputation of the whole lineage.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the id's CRC-32, as text, leaves ``fold`` when divided by ``folds``; true for null ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(True))


def labelled_sample(documents: DataFrame, labels: DataFrame, label_col: str, rows: int, most_bytes: int,
                    id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, int]]:
    """(text, label) of at most ``rows`` labelled ids, picked by their hash; whole texts of 1 to ``most_bytes`` bytes."""
    chosen = (labels.where(F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("label")).distinct()
              .orderBy(F.xxhash64("__id"), "__id", "label").limit(rows))
    texts = documents.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text"))
    return [tuple(r) for r in texts.where(F.octet_length("text").between(1, most_bytes))
            .join(F.broadcast(chosen), "__id").select("text", "label").sort(F.xxhash64("text"), "label").collect()]


def sample_by_class(rows: DataFrame, class_col: str, each: int, most_bytes: int, id_col: str = "doc_id",
                    text_col: str = "text") -> list[tuple[str, str]]:
    """(text, class) of about ``each`` whole texts per class, and never more, picked by the id's hash."""
    fitting = rows.where(F.col(class_col).isNotNull() & F.octet_length(text_col).between(1, most_bytes))
    counts = fitting.groupBy(class_col).count().collect()
    chosen = F.lit(False)
    for name, count in counts:
        one_in = max(1, count // each)
        chosen = chosen | ((F.col(class_col) == name) & (F.pmod(F.xxhash64(id_col), F.lit(one_in)) == 0))
    found: dict[str, list[str]] = {name: [] for name, _ in counts}
    for text, name in fitting.where(chosen).select(text_col, class_col).sort(class_col, F.xxhash64(text_col)).collect():
        found[name].append(text)
    return [(text, name) for name in sorted(found) for text in found[name][:each]]


def text_of(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def same_row(left: DataFrame, right: DataFrame, pairs: dict[str, str]) -> Column:
    """Null-safe equality of ``left`` columns with the ``right`` columns they map to."""
    return reduce(lambda a, b: a & b, (left[a].eqNullSafe(right[b]) for a, b in pairs.items()))


def ascii_lower(col: Column) -> Column:
    """A-Z to a-z; every other character, accented capitals included, stays."""
    return F.translate(col, UPPER, UPPER.lower())


def with_running_total(df: DataFrame, groups: list[str], order: list[str], value: str,
                       out: str, label: str) -> DataFrame:
    """Add ``out``: the running total of the whole-number ``value`` within ``groups``, in ``order``.

    A plain window would bring each group into one task.  Here the rows are
    range-partitioned in order, each slice is summed on its own, and the totals
    of earlier slices (one small row per slice and group) are added.  ``order``
    must tell all rows apart, or tied rows must be interchangeable.
    """
    keys = [*groups, *order]
    sliced = staged(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("__slice", F.spark_partition_id()), label)
    before = Window.partitionBy(*groups).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy(*groups, "__slice").agg(F.sum(value).alias("__sum"))
               .withColumn("__before", F.coalesce(F.sum("__sum").over(before), F.lit(0)))
               .select(*(F.col(g).alias(f"__{g}") for g in groups), F.col("__slice").alias("__of"), "__before"))
    inside = Window.partitionBy("__slice", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = sliced.withColumn(out, F.sum(value).over(inside))
    match = same_row(totals, offsets, {"__slice": "__of"} | {g: f"__{g}" for g in groups})
    return (totals.join(offsets, match).withColumn(out, F.col(out) + F.col("__before"))
            .drop("__slice", "__of", "__before", *(f"__{g}" for g in groups)))
