"""Mix sources to target weights by entropy balancing.

Each source should contribute a target number of words.  Among all document
rates that meet these token constraints, entropy balancing takes the ones
closest (in relative entropy) to leaving every document as it is.  A document
may appear 0, 1 or 2 times, so its expected copies have the form

    rate(u) = (e^u + 2 e^2u) / (1 + e^u + e^2u),   u = tilt of its source x relative size,

and the tilts solve a convex dual with one unknown per source.  Newton steps
find them: each step is one aggregation over a histogram of document sizes, so
its cost does not follow the text.  A bracket that closes around every root
takes over when a step would leave it.

Rates are rounded to whole copies along the documents of a source in order of
size: the running total of the fractions decides who gets the next copy, which
keeps the words taken within about one document of the target.

Defined cases: null sources form one source that comes last; null and empty
texts have size 0 and stay once; identical rows share one decision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import same_row, staged, text_of, with_running_total

#: Copies are counted in billionths while rates are fractions, so that sums do not depend on their order.
UNIT = 10**9
#: Starting points tried for the rounding; the one that comes nearest to the target wins.
PHASES = 16
#: Beyond this a rate equals 0 or 2 to double precision.
FAR = 40.0


def word_count(text: Column) -> Column:
    """How many runs of characters other than space and \\t \\n \\v \\f \\r the text has."""
    return F.regexp_count(text, F.lit("[^ \\t-\\r]+")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code-point order, nulls last, take ``weights`` in turn and split
    ``share`` times all words.  No target exceeds ``most`` times its source's
    size; what is cut off is shared again by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "last", F.col("source").isNull().cast("int")).withColumn("one", F.lit(1))
    ranked = with_running_total(totals, [], ["last", "source"], "one", "place", "source-order")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = staged(ranked.select("source", "source_size", weight.alias("weight")), "source-weights")
    limit = F.col("source_size") * most
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    rate, full = 0.0, -1
    while True:
        at_limit = F.col("weight") * rate > limit
        count, taken, rest = sources.agg(
            F.count_if(at_limit), F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~at_limit, F.col("weight"))), F.lit(0.0))).first()
        if count == full or not rest:
            break
        full, rate = count, max(rate, (budget - taken) / rest)
    return sources.select("source", "source_size", F.least(F.col("weight") * rate, limit).alias("target"))


def _odds(tilt: Column) -> tuple[Column, Column]:
    u = F.greatest(F.lit(-FAR), F.least(F.lit(FAR), tilt))
    return F.exp(u), F.exp(2 * u)


def expected_copies(tilt: Column) -> Column:
    one, two = _odds(tilt)
    return (one + 2 * two) / (1 + one + two)


def copies_variance(tilt: Column) -> Column:
    one, two = _odds(tilt)
    return (one + 4 * two) / (1 + one + two) - F.pow(expected_copies(tilt), 2)


def source_tilts(histogram: DataFrame, targets: DataFrame, tolerance: float = 1e-6,
                 max_steps: int = 60) -> DataFrame:
    """(source, scale, tilt): the solution of the dual, by Newton steps over (source, size, rows)."""
    mean = (histogram.where("size > 0").groupBy("source")
            .agg((F.sum(F.col("size") * F.col("rows")) / F.sum("rows")).alias("scale")))
    found = staged(targets.join(mean, same_row(targets, mean, {"source": "source"})).select(
        targets.source, "target", "scale", F.lit(0.0).alias("tilt"), F.lit(-1e7).alias("low"),
        F.lit(1e7).alias("high"), F.lit(False).alias("done")), "tilts")
    for _ in range(max_steps):
        # tied by name: both sides come from files of their own
        state = found.withColumnRenamed("source", "of")
        points = histogram.join(state, histogram["source"].eqNullSafe(state["of"]))
        u = F.col("tilt") * F.col("size") / F.col("scale")
        mass = F.col("rows") * F.col("size")
        sums = points.groupBy("of", "target", "scale", "tilt", "low", "high").agg(
            F.sum(mass * expected_copies(u)).alias("words"),
            F.sum(mass * F.col("size") / F.col("scale") * copies_variance(u)).alias("slope"))
        excess = F.col("words") - F.col("target")
        low, high = F.when(excess < 0, F.col("tilt")).otherwise(F.col("low")), \
            F.when(excess > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide(excess, F.col("slope"))
        # in a bracket that still spans zero, halve the distance on a cube scale
        middle = F.pow(F.cbrt("low") / 2 + F.cbrt("high") / 2, F.lit(3.0))
        done = F.abs(excess) <= tolerance * F.col("target")
        found = staged(
            sums.withColumn("done", done).withColumn("low", low).withColumn("high", high)
            .withColumn("next", F.when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise(middle))
            .select(F.col("of").alias("source"), "target", "scale",
                    F.when(F.col("done"), F.col("tilt")).otherwise(F.col("next")).alias("tilt"),
                    "low", "high", "done"), "tilts")
        if found.where(~F.col("done")).isEmpty():
            break
    return found.select("source", "scale", F.round("tilt", 9).alias("tilt"))


def document_copies(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                    most: float = 2.0, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """(id, source, body, rows, size, source_size, target, rate, copies) for each distinct document.

    ``body`` is the text's hash, and ``rows`` says how many rows are alike in
    id, source and text; each of them gets the same ``copies``.  ``most`` may not
    exceed 2, the largest number of copies.
    """
    if not 0 < most <= 2:
        raise ValueError("most must be above 0 and at most 2")
    rows = documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                            F.xxhash64(text_of(text_col)).alias("body"), word_count(text_of(text_col)).alias("size"))
    items = staged(rows.groupBy("id", "source", "body", "size").agg(F.count("*").alias("rows")), "sizes")
    targets = staged(source_targets(items.select("source", (F.col("size") * F.col("rows")).alias("size")),
                                    weights, share, most), "targets")
    histogram = staged(items.groupBy("source", "size").agg(F.sum("rows").alias("rows")), "size-histogram")
    tilts = source_tilts(histogram, targets)
    goals = targets.join(tilts, same_row(targets, tilts, {"source": "source"}), "left").select(
        targets.source.alias("of"), "source_size", "target", "scale", "tilt")
    tilt = F.col("tilt") * F.col("size") / F.col("scale")
    rated = (items.join(goals, items["source"].eqNullSafe(goals["of"])).drop("of")
             .withColumn("rate", F.when(F.col("target") >= 2 * F.col("source_size"), 2.0)
                         .otherwise(expected_copies(tilt)))
             .withColumn("rate", F.when(F.col("size") == 0, 1.0).otherwise(F.col("rate")))
             .withColumn("whole", F.floor("rate"))
             .withColumn("part", F.round((F.col("rate") - F.col("whole")) * UNIT).cast("long")))
    summed = staged(with_running_total(rated, ["source"], ["size", "id", "body"], "part", "upto", "copies"), "copies")

    def copies(phase: Column) -> Column:
        return F.col("whole") + F.floor((F.col("upto") + phase) / UNIT) - F.floor(
            (F.col("upto") - F.col("part") + phase) / UNIT)

    phases = [i * UNIT // PHASES for i in range(PHASES)]
    errors = summed.groupBy("source").agg(*(
        F.abs(F.sum(F.col("size") * F.col("rows") * copies(F.lit(p))) - F.first("target")).alias(f"error{i}")
        for i, p in enumerate(phases)))
    best = errors.select(F.col("source").alias("of"), F.array_min(F.array(*(
        F.struct(F.col(f"error{i}").alias("error"), F.lit(p).cast("long").alias("phase"))
        for i, p in enumerate(phases)))).phase.alias("phase"))
    mixed = summed.join(best, summed["source"].eqNullSafe(best["of"])).withColumn("copies", copies(F.col("phase")))
    return mixed.select("id", "source", "body", "rows", "size", "source_size", "target", "rate",
                        F.col("copies").cast("int").alias("copies"))


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """``document_copies`` with one row for each row of ``documents``."""
    copies = document_copies(documents, **options)
    return copies.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).drop("row", "rows")


def mixed_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", **options) -> DataFrame:
    """The documents that the mix takes, all columns kept, with their number of ``copies`` (1 or 2)."""
    chosen = (document_copies(documents, id_col=id_col, text_col=text_col, source_col=source_col, **options)
              .where("copies > 0").select(F.col("id").alias("__id"), F.col("source").alias("__source"),
                                          F.col("body").alias("__body"), F.col("copies").alias("__copies")))
    hashed = documents.drop("copies").withColumn("__hash", F.xxhash64(text_of(text_col)))
    same = same_row(hashed, chosen, {id_col: "__id", source_col: "__source", "__hash": "__body"})
    return (hashed.join(chosen, same).withColumn("copies", F.col("__copies"))
            .drop("__hash", "__id", "__source", "__body", "__copies"))
