"""Judge URLs by rules first, and by gradient-boosted trees where no rule fits.

The trees see lexical features only: lengths, path depth, digit share, character
entropy, counts of query parameters, and how often labelled URLs under the same
host suffix were blocked.  The trees are trained on a bounded sample of labelled
URLs; the blocked share of a host suffix counts every labelled URL.

Defined cases: a null URL, or one without ``://``, has an empty host and path;
no rule fits it and the trees judge its (empty) features.  Without any labelled
URL nothing is learned and such URLs are allowed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import ascii_lower, staged

LOCATION = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LEXICAL = ["url_chars", "host_chars", "path_chars", "host_parts", "depth", "digits", "host_digits",
           "hyphens", "entropy", "parameters", "secure"]
#: Strength of the prior in a suffix's share of blocked URLs, in URLs.
PRIOR = 4.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(url, LOCATION, i), F.lit(""))
    return ascii_lower(part(1)), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host suffix, then path prefix) that fits, or null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        suffix, slash, prefix = rule.partition("/")
        fit = ((host == suffix) | host.endswith("." + suffix)) & path.startswith(slash + prefix)
        fits = F.when(fit, F.lit(rule)).otherwise(fits)
    return fits


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits; 0 for an empty text."""
    size = F.length(text)
    terms = F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0),
        lambda total, char: total + F.when(char == "", 0.0).otherwise(
            (size - F.length(F.replace(text, char, F.lit("")))) *
            F.log2((size - F.length(F.replace(text, char, F.lit("")))).cast("double"))))
    return F.when(size > 0, F.log2(size.cast("double")) - terms / size).otherwise(0.0)


def lexical_features(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add host, path, the ``LEXICAL`` columns and the host's last two and three parts."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    host, path = host_and_path(F.col(url_col))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)

    def share(text: Column, chars: str) -> Column:
        return F.coalesce(F.try_divide(F.regexp_count(text, F.lit(chars)), F.length(text)), F.lit(0.0))

    return (urls.withColumns({"host": host, "path": path}).withColumns({
        "url_chars": F.length(url).cast("double"), "host_chars": F.length("host").cast("double"),
        "path_chars": F.length("path").cast("double"),
        "host_parts": F.size(F.split("host", r"\.")).cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digits": share(url, "[0-9]"), "host_digits": share(F.col("host"), "[0-9]"),
        "hyphens": F.regexp_count("host", F.lit("-")).cast("double"), "entropy": _entropy(url),
        "parameters": F.when(query == "", 0.0).otherwise(F.size(F.split(query, "&")).cast("double")),
        "secure": url.startswith("https:").cast("double"),
        "suffix2": F.substring_index("host", ".", -2), "suffix3": F.substring_index("host", ".", -3)}))


class UrlModel:
    """Fitted trees with the suffix table they were trained on."""

    def __init__(self, trees: PipelineModel | None, suffixes: DataFrame, base: float):
        self.trees, self.suffixes, self.base = trees, suffixes, base

    def score(self, urls: DataFrame, url_col: str = "url") -> DataFrame:
        """Add ``blocked``: 1.0 where the trees would block the URL, else 0.0 (and the feature columns)."""
        rows = lexical_features(urls, url_col)
        if self.trees is None:
            return rows.withColumn("blocked", F.lit(0.0))
        for level in ("suffix2", "suffix3"):
            known = self.suffixes.where(F.col("level") == level).select(
                F.col("suffix").alias(level), ((F.col("blocked") + PRIOR * self.base) / (F.col("seen") + PRIOR))
                .alias(f"{level}_blocked"), F.log1p("seen").alias(f"{level}_seen"))
            rows = rows.join(known, level, "left")
        filled = rows.fillna({"suffix2_blocked": self.base, "suffix3_blocked": self.base,
                              "suffix2_seen": 0.0, "suffix3_seen": 0.0})
        return self.trees.transform(filled).withColumnRenamed("prediction", "blocked")


def train_url_model(labelled: DataFrame, url_col: str = "url", label_col: str = "block", sample: int = 20_000,
                    rounds: int = 10, depth: int = 4) -> UrlModel:
    """Fit the trees on at most ``sample`` labelled URLs (1 = block), chosen by the URL's hash.

    The suffix table counts all labelled URLs, so a host is known however few of
    its URLs are in the sample.  A URL's own label is left out of its suffix
    shares while training.
    """
    known_urls = (labelled.where(F.col(url_col).isNotNull() & F.col(label_col).isNotNull())
                  .select(F.col(url_col).alias("url"), F.col(label_col).cast("double").alias("label")))
    chosen = staged(known_urls.orderBy(F.xxhash64("url"), "url").limit(sample), "labelled-urls")
    rows = lexical_features(chosen)
    suffixes = staged(lexical_features(known_urls).select("label", F.explode(F.create_map(
        F.lit("suffix2"), F.col("suffix2"), F.lit("suffix3"), F.col("suffix3"))).alias("level", "suffix"))
        .groupBy("level", "suffix").agg(F.count("*").alias("seen"), F.sum("label").alias("blocked")), "url-suffixes")
    base = suffixes.where("level = 'suffix2'").agg(F.try_divide(F.sum("blocked"), F.sum("seen"))).first()[0] or 0.0
    for level in ("suffix2", "suffix3"):
        known = suffixes.where(F.col("level") == level).select(F.col("suffix").alias(level), "seen", "blocked")
        rows = rows.join(known, level).withColumns({
            f"{level}_blocked": (F.col("blocked") - F.col("label") + PRIOR * base) / (F.col("seen") - 1 + PRIOR),
            f"{level}_seen": F.log1p("seen")}).drop("seen", "blocked")
    inputs = [*LEXICAL, "suffix2_blocked", "suffix2_seen", "suffix3_blocked", "suffix3_seen"]
    stages = [VectorAssembler(inputCols=inputs, outputCol="features"),
              GBTClassifier(featuresCol="features", labelCol="label", maxIter=rounds, maxDepth=depth, seed=7)]
    if chosen.isEmpty():
        return UrlModel(None, suffixes, base)
    training = staged(rows.select("label", *inputs), "url-features").coalesce(4)
    return UrlModel(Pipeline(stages=stages).fit(training), suffixes, base)


def judge_urls(urls: DataFrame, rules: dict[str, str], model: UrlModel, url_col: str = "url") -> DataFrame:
    """Add host, path, rule (null where none fits) and verdict (``allow`` or ``block``).

    ``rules`` maps ``host/path-prefix`` to a verdict; the longest fitting rule
    wins, and the model decides for URLs without one.  Columns that already have
    one of the four names are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    rows = urls.select(F.struct("*").alias("__row"), F.col(url_col).alias("url"))
    scored = model.score(rows).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.when(F.col("blocked") == 1.0, "block").otherwise("allow")
    for rule, ruled in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(ruled)).otherwise(verdict)
    return scored.withColumn("verdict", verdict).select(
        *(F.col("__row").getField(c).alias(c) for c in urls.columns if c not in added), *added)
