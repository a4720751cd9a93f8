"""Remove lines that many documents share, keeping one document's copy of each.

A line counts by its key: white space stripped at both ends, A-Z lower-cased.
Keys of at least ``min_chars`` characters found in at least ``min_docs``
documents lose all their lines, except those in the largest document id that
holds the key.

The text itself never travels with the lines.  Each long line becomes a
128-bit hash with its document and position; the hashes are range-partitioned
with a secondary sort by document, so a line that a third of all documents hold
spreads over many tasks, each of which streams its own run and passes on one
row.  What returns to the documents is a compressed bitmap: one 64-bit word per
64 lines, and only for words in which some line goes.

Defined cases: a null or empty text is one empty line, which stays.  Rows that
repeat a document id count as one document; rows without an id count as one
document per distinct text.  Other columns of the documents are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import SPACES, ascii_lower, same_row, staged, text_of

ALL_KEPT = -1  # a 64-bit word with every bit set


def split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def long_lines(documents: DataFrame, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """(id, body, anon, high, low, pos): one row for each line with a key of enough characters."""
    text = text_of(text_col)
    body = F.xxhash64(text)
    lines = documents.select(
        F.col(id_col).alias("id"), body.alias("body"),
        F.when(F.col(id_col).isNull(), body).alias("anon"),
        F.posexplode(split_lines(text)).alias("pos", "line"))
    keys = (lines.withColumn("key", F.btrim("line", F.lit(SPACES)))
            .where(F.length("key") >= min_chars).withColumn("key", ascii_lower(F.col("key"))))
    return keys.select("id", "body", "anon", F.xxhash64("key").alias("high"),
                       F.xxhash64(F.lit(1), "key").alias("low"), "pos")


def repeated_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """(high, low, keeper): hashes in at least ``min_docs`` documents, and the document that keeps them."""
    run = ["high", "low", "id", "anon"]
    sorted_runs = lines.repartitionByRange(*run).sortWithinPartitions(*run, "pos")
    first_in_document = sorted_runs.groupBy(*run).agg(F.min("pos").alias("pos"))
    return (first_in_document.groupBy("high", "low")
            .agg(F.count("*").alias("documents"), F.max(F.struct("id", "anon")).alias("keeper"))
            .where(F.col("documents") >= min_docs).select("high", "low", "keeper"))


def keep_bitmaps(documents: DataFrame, min_chars: int = 40, min_docs: int = 5,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, body, keep): which lines each changed document keeps.

    ``body`` is the text's hash, which tells rows with the same id apart.
    ``keep`` maps a word's number to 64 bits, bit b of word w for line 64w + b;
    a word that is absent keeps all its lines, and so does an absent document.
    """
    lines = staged(long_lines(documents, min_chars, id_col, text_col), "line-hashes")
    repeated = staged(repeated_lines(lines, min_docs), "repeated-lines")
    dropped = (lines.join(repeated, ["high", "low"])
               .where(~F.struct("id", "anon").eqNullSafe(F.col("keeper"))))
    bit = F.expr("shiftleft(1L, pos % 64)")
    words = (dropped.groupBy("id", "body", F.expr("pos div 64").cast("int").alias("word"))
             .agg(F.bitwise_not(F.bit_or(bit)).alias("bits")))
    return words.groupBy("id", "body").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def without_repeated_lines(documents: DataFrame, min_chars: int = 40, min_docs: int = 5,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with ``text_col`` reduced to its kept lines, plus ``n_lines`` and ``n_dropped``.

    Null texts become empty.  Columns that already have the two names are replaced.
    """
    bitmaps = (keep_bitmaps(documents, min_chars, min_docs, id_col, text_col)
               .select(F.col("id").alias("__id"), F.col("body").alias("__hash"), F.col("keep").alias("__keep")))
    hashed = documents.withColumn("__body", F.xxhash64(text_of(text_col)))
    joined = hashed.join(bitmaps, same_row(hashed, bitmaps, {id_col: "__id", "__body": "__hash"}), "left")
    lines = split_lines(text_of(text_col))
    words = F.transform(F.sequence(F.lit(0), F.expr("size(__lines) div 64")),
                        lambda w: F.coalesce(F.col("__keep")[w.cast("int")], F.lit(ALL_KEPT).cast("long")))
    marked = (joined.withColumn("__lines", F.when(F.col("__keep").isNotNull(), lines))
              .withColumn("__words", F.when(F.col("__keep").isNotNull(), words)))
    kept = F.filter("__lines", lambda _, i: F.getbit(
        F.get("__words", F.floor(i / 64).cast("int")), F.pmod(i, F.lit(64))) == 1)
    gone = F.aggregate(F.map_values("__keep"), F.lit(0).cast("long"), lambda n, w: n + 64 - F.bit_count(w))
    return (marked.withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.coalesce(gone, F.lit(0).cast("long")))
            .withColumn(text_col, F.coalesce(F.array_join(kept, "\n"), text_of(text_col)))
            .drop("__body", "__id", "__hash", "__keep", "__lines", "__words"))
