"""Movies whose texts are most alike, by weighted words, for movies that nobody has rated.

A word weighs its occurrences times ``ln((N + 1) / (df + 1))``, and similarity is the
cosine of two movies' weights.  Pairs that share a word are never made into rows: blocks
of new movies meet blocks of rated ones, and each task adds up the shared words of its
block by an inverted index.  Only a new movie's best matches in each block leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import simple_lower
from reelrank.operators.catalog import SEARCH_DOCUMENTS_SQL
from reelrank.operators.ranking import top_k
from reelrank.sources.store import written

TEXT_COLUMNS = ("name", "descri", "genres", "actors", "directors", "tags")
#: Movies in one block, at most.
NEW_BLOCK, RATED_BLOCK = 16_384, 32_768
#: Fewer rated movies are still dealt to this many blocks, unless these would have under LEAST_RATED movies.
SPREAD, LEAST_RATED = 32, 256
#: Scores closer than this are equal; sums in another order differ by less.
DECIMALS = 12


def word_weights(documents: DataFrame) -> DataFrame:
    """(mid, word, df, w): the words of each document with their share of its length, ``w``.

    Words are runs of letters and digits within one field, in lower case.  Words that
    every document holds weigh nothing and are left out.
    """
    # a space ends a word, so words never run from one field into the next
    text = simple_lower(F.concat_ws(" ", *TEXT_COLUMNS))
    counts = (documents.select("mid", F.explode(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))).alias("word"))
              .groupBy("mid", "word").agg(F.count(F.lit(1)).alias("tf")))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    total = documents.count()
    weighed = counts.join(holding, "word").withColumn("w", F.col("tf") * F.log((F.lit(total) + 1.0) / (F.col("df") + 1)))
    lengths = weighed.groupBy("mid").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    return (weighed.where("w > 0").join(lengths, "mid")
            .select("mid", "word", "df", (F.col("w") / F.col("length")).alias("w")))


def cold_start_neighbours(documents: DataFrame, ratings: DataFrame, k: int = 20) -> DataFrame:
    """(mid, rid, sim, rank): for each document's movie without ratings, the ``k`` rated movies most like it."""
    texts = written(word_weights(documents).groupBy("mid").agg(F.collect_list("word").alias("words"), F.collect_list("w").alias("ws")),
                    "word-weights")
    rated_ids = ratings.select("mid").distinct()
    new, rated = texts.join(rated_ids, "mid", "left_anti"), texts.join(rated_ids, "mid", "left_semi")
    n_new, n_rated = new.count(), rated.count()
    new_blocks = max(1, -(-n_new // NEW_BLOCK))
    rated_blocks = max(1, -(-n_rated // RATED_BLOCK), min(SPREAD, n_rated // LEAST_RATED))

    def own(blocks: int):
        return F.pmod(F.xxhash64("mid"), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    dealt = new.select(F.lit(False).alias("rated"), "mid", "words", "ws", own(new_blocks).alias("a"), every(rated_blocks).alias("b"))
    dealt = dealt.unionByName(rated.select(
        F.lit(True).alias("rated"), "mid", "words", "ws", every(new_blocks).alias("a"), own(rated_blocks).alias("b")))

    def match(table: pa.Table) -> pa.Table:
        return best_matches(table.filter(pc.invert(table["rated"])), table.filter(table["rated"]), k)

    scored = dealt.groupBy("a", "b").applyInArrow(match, "mid long, rid long, sim double")
    return (top_k(scored, ["mid"], [F.desc(F.round("sim", DECIMALS)), F.asc("rid")], k)
            .select("mid", "rid", "sim", "rank"))


def best_matches(new: pa.Table, rated: pa.Table, k: int) -> pa.Table:
    """(mid, rid, sim): the ``k`` rated movies most like each new one, and all that equal the last of them."""
    words = pc.list_flatten(rated["words"])
    known = pc.unique(words)
    code = pc.index_in(words, value_set=known).to_numpy()
    order = np.argsort(code, kind="stable")
    holder = np.repeat(np.arange(len(rated)), pc.list_value_length(rated["words"]).to_numpy())[order]
    weight = pc.list_flatten(rated["ws"]).to_numpy()[order]
    starts = np.searchsorted(code[order], np.arange(len(known) + 1))
    asked = pc.fill_null(pc.index_in(pc.list_flatten(new["words"]), value_set=known), -1).to_numpy()
    asked_weight = pc.list_flatten(new["ws"]).to_numpy()
    ends = np.cumsum(pc.list_value_length(new["words"]).to_numpy())
    mids, rids, found = new["mid"].to_numpy(), rated["mid"].to_numpy(), []
    for i, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
        sims = np.zeros(len(rids))
        for c, w in zip(asked[start:end], asked_weight[start:end]):
            if c >= 0:
                held = slice(starts[c], starts[c + 1])
                sims[holder[held]] += w * weight[held]  # a movie holds a word once
        least = np.partition(sims, -k)[-k] if len(sims) > k else 0.0
        near = np.flatnonzero((sims > 0) & (sims >= least - 10.0 ** (1 - DECIMALS)))
        found.append((np.full(len(near), mids[i]), rids[near], sims[near]))
    mid, rid, sim = map(np.concatenate, zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0),)
    return pa.table({"mid": pa.array(mid, pa.int64()), "rid": pa.array(rid, pa.int64()), "sim": pa.array(sim, pa.float64())})


def new_movie_vectors(neighbours: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """(id, features) of new movies: the mean of their neighbours' vectors, weighted by similarity.

    Neighbours without a vector are left out; without any, a movie has no vector.
    """
    parts = (neighbours.join(movie_factors.select(F.col("id").alias("rid"), "features"), "rid")
             .select("mid", "sim", F.posexplode("features").alias("at", "x")))
    means = parts.groupBy("mid", "at").agg((F.sum(F.col("sim") * F.col("x")) / F.sum("sim")).alias("x"))
    return (means.groupBy(F.col("mid").alias("id"))
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "x"))), lambda e: e["x"]).alias("features")))


# Reference SQL (DuckDB): every new movie against every rated one.

_WORDS_SQL = f"""
SELECT mid, word, count(*) AS tf FROM (
  SELECT mid, unnest(regexp_extract_all(lower(concat_ws(' ', {', '.join(TEXT_COLUMNS)})), '[\\pL\\pN]+')) AS word
  FROM ({SEARCH_DOCUMENTS_SQL})) GROUP BY mid, word
"""

COLD_START_NEIGHBOURS_SQL = f"""
WITH words AS MATERIALIZED ({_WORDS_SQL}),
n AS (SELECT count(*) AS n FROM ({SEARCH_DOCUMENTS_SQL})),
weights AS MATERIALIZED (
  SELECT mid, word, tf * ln((n + 1) / (df + 1)) AS w
  FROM words JOIN (SELECT word, count(*) AS df FROM words GROUP BY word) USING (word), n),
lengths AS (SELECT mid, sqrt(sum(w * w)) AS length FROM weights GROUP BY mid),
sims AS (
  SELECT a.mid, b.mid AS rid, sum(a.w * b.w) / (any_value(la.length) * any_value(lb.length)) AS sim
  FROM weights a JOIN weights b USING (word)
  JOIN lengths la ON la.mid = a.mid JOIN lengths lb ON lb.mid = b.mid
  WHERE a.mid NOT IN (SELECT mid FROM ratings) AND b.mid IN (SELECT mid FROM ratings)
  GROUP BY a.mid, b.mid)
SELECT mid, rid, sim, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY mid ORDER BY round(sim, {DECIMALS}) DESC, rid) AS INT) AS rank
  FROM sims WHERE sim > 0) WHERE rank <= 20
"""
