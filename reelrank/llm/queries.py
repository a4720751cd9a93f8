"""The corpus operators applied to whole tables: one function of (spark, data_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (
    decontamination, exact_dedup, hard_negatives, line_dedup, mixing, permutation_index, quality,
    shingle_join, toxicity, url_filter, whitening,
)
from reelrank.llm.common import in_fold, labelled_sample, read_table, sample_by_class
from reelrank.llm.language import LanguageModel, identify_languages, read_pieces
from reelrank.llm.quality import score_texts

#: Host and path prefix to verdict; the longest fitting rule wins.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Parts of host names that mark gambling, adult, pharmacy, advertising and spam sites; they label the
#: URLs from which the URL model learns what such addresses look like.
UNWANTED_HOSTS = r"(^|[-.])(adult|ads|bets|casino|pills|spam)([-.]|$)"
#: Texts that score lower are junk.
GOOD_ENOUGH = 0.3


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, word for word or with small edits."""
    found = decontamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "distance")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with sources weighing 3, 1, 2 in turn."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "rate", "copies")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may be crawled, and the rule that says so, if any."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    host, _ = url_filter.host_and_path(F.col("url"))
    labelled = pages.withColumn("block", host.rlike(UNWANTED_HOSTS).cast("int"))
    judged = url_filter.judge_urls(pages, URL_RULES, url_filter.train_url_model(labelled))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    copies = exact_dedup.exact_copies(spark, f"{data_dir}/documents.parquet")
    return copies.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.col("digest").alias("text_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because others repeat them, and what is left."""
    kept = line_dedup.without_repeated_lines(read_table(spark, data_dir, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles, directly or through others."""
    found = shingle_join.similar_documents(read_table(spark, data_dir, "documents"), percent=80)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from four fifths of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    samples = labelled_sample(documents, read_table(spark, data_dir, "labels").where(~held_out), "toxic",
                              rows=4000, most_bytes=200_000)
    scored = score_texts(documents, toxicity.ToxicityClassifier(samples), ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document's text is, learned from four fifths of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    scored = score_texts(documents, quality_model(documents, read_table(spark, data_dir, "labels")), ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.CompressionClassifier:
    """The quality classifier, fitted on at most 8,000 texts outside the held-out fifth."""
    return quality.CompressionClassifier(labelled_sample(
        documents, labels.where(~in_fold("doc_id", 5, 0)), "quality", rows=8000, most_bytes=200_000))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of those that name theirs."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    taught = documents.where(~held_out & F.col("lang").isNotNull())
    model = LanguageModel(sample_by_class(taught, "lang", each=300, most_bytes=50_000), read_pieces())
    found = identify_languages(documents, model, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its eight main whitened components."""
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    whole = read_table(spark, data_dir, "embeddings").where(F.forall("embedding", lambda c: F.abs(c) < 2.0**40))
    return whitening.whiten(whole.select("vec_id", steps.alias("vec")), components=8).withColumnRenamed("id", "vec_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    found = permutation_index.nearest_rows(read_table(spark, data_dir, "embeddings"), F.col("id") % 100 == 0, k=10,
                                           vec_col="embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh carries a wrong label, as noisy data does."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    whole = read_table(spark, data_dir, "embeddings").where(F.forall("embedding", lambda c: F.abs(c) < 2.0**18))
    return hard_negatives.hard_negatives(whole.select("vec_id", label.alias("label"), steps.alias("vec")), F.col("id") % 50 == 0)
