"""Keyed tables and text forms on small made-up rows."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from reelrank.operators.ratings import validate_ratings
from reelrank.sources.store import KeyedTable, read_if_present


def test_small_writes_change_their_keys_only(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/table", "uid")
    assert table.rows() is None
    rows = lambda *r: spark.createDataFrame(r, "uid long, recs string")
    table.put(rows((1, "a"), (2, "b")), "first")
    before = table.read()
    table.put(rows((2, "c"), (3, "d")), "stream", 7)
    table.put(rows((1, "delivered again")), "stream", 7)
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "c"), (3, "d")]
    assert sorted(map(tuple, before.collect())) == [(1, "a"), (2, "b")]
    table.put(rows((3, "e")), "new stream", 7)
    table.compact()
    table.put(rows((4, "f")), "new stream", 8)
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "c"), (3, "e"), (4, "f")]
    assert table.rows().count() == 4


def test_only_a_missing_path_counts_as_absent(spark, scratch):
    assert read_if_present(lambda: spark.read.text(f"{scratch}/nothing")) is None
    with pytest.raises(AnalysisException):
        read_if_present(lambda: spark.range(1).select("missing"))


def test_every_further_copy_is_a_duplicate(spark):
    ratings = spark.range(25_001).select(F.lit(1).cast("long").alias("uid"), F.lit(2).cast("long").alias("mid"),
                                         F.lit(3.5).alias("score"), F.lit(9).cast("long").alias("timestamp"))
    assert validate_ratings(ratings).where("reason = 'duplicate'").count() == 25_000
