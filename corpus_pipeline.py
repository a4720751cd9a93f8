"""From raw documents to a training mix: filter, deduplicate, decontaminate, weigh.

``STAGES`` names the steps in order.  Each takes (spark, docs, data_dir) and
returns a DataFrame; ``run`` writes every result to the shared work folder and
starts the next step from those files, so a failure repeats one step at most.
All steps but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import read_table, staged
from reelrank.llm.decontamination import without_items
from reelrank.llm.line_dedup import without_repeated_lines
from reelrank.llm.mixing import mixed_documents
from reelrank.llm.quality import good_texts
from reelrank.llm.queries import GOOD_ENOUGH, quality_model
from reelrank.llm.shingle_join import one_of_each_group


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    return good_texts(docs, quality_model(docs, read_table(spark, data_dir, "labels")), GOOD_ENOUGH)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Long lines that at least five documents share stay in one of them only."""
    return (without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80% alike."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark item, edited or not."""
    return without_items(docs, read_table(spark, data_dir, "benchmark"))


def weigh_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the final mix, with how often each is used in ``copies``."""
    return mixed_documents(docs)


STAGES = [
    ("quality", drop_junk),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", weigh_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
