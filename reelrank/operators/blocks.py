"""Blocked dense kernels: exact top-k scoring, predictions of pairs and all-pairs cosine.

These problems need vectors of both sides of very many pairs.  Instead of a row-level
join, which would copy a vector for every pair, vectors are hashed into blocks of
bounded size, each pair of blocks meets in one group, and NumPy works on the two blocks
as matrices.  A vector travels once to every block it meets, so there are only as many
blocks as tasks run at once, or as their size asks for.  Each pair of blocks has a task
of its own.  Blocks are multiplied piece by piece, which bounds the memory of one group.

Products are taken in single precision first.  They only rule pairs out, with a margin
for their rounding; whatever remains is computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import norm
from reelrank.operators.ranking import top_k

#: Vectors in one block, at most.
ROW_BLOCK, COLUMN_BLOCK = 65_536, 262_144
#: Fewer rows are still dealt to one block for each task that runs at once, up to this many,
#: unless these would have under LEAST_ROWS rows.
SPREAD, LEAST_ROWS = 32, 1024
#: Rows and columns that are multiplied at once; their products fit a processor's cache.
PIECE = 1024
#: Relative rounding of a single-precision number.
ROUNDING = 2.0 ** -23


def _block_count(n: int, block_size: int) -> int:
    return max(1, -(-n // block_size))


def _row_blocks(side: DataFrame, n: int, block_size: int) -> int:
    """Blocks for ``n`` rows; ``side`` only tells the session."""
    at_once = min(SPREAD, side.sparkSession.sparkContext.defaultParallelism)
    return max(_block_count(n, block_size), min(at_once, _block_count(n, LEAST_ROWS)))


def _block_of(id_col: str, blocks: int, salt: int):
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(salt)), F.lit(blocks)).cast("int")


ROW, COLUMN, PAIR = range(3)


def _meeting(rows: DataFrame | None, columns: DataFrame, pairs: DataFrame | None, row_blocks: int, column_blocks: int) -> DataFrame:
    """Both sides' (id, features) and the (row, column, value) pairs, each where its blocks meet.

    Pairs may have numbers of their own in ``features``.
    """
    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    nothing = [F.lit(None).cast("long").alias("item"), F.lit(None).cast("double").alias("value")]
    dealt = columns.select(F.lit(COLUMN).alias("side"), "id", *nothing, "features",
                           every(row_blocks).alias("rblock"), _block_of("id", column_blocks, 29).alias("cblock"))
    if rows is not None:
        dealt = dealt.unionByName(rows.select(F.lit(ROW).alias("side"), "id", *nothing, "features",
                                              _block_of("id", row_blocks, 17).alias("rblock"), every(column_blocks).alias("cblock")))
    if pairs is not None:
        numbers = F.col("features") if "features" in pairs.columns else F.array().cast("array<double>").alias("features")
        dealt = dealt.unionByName(pairs.select(
            F.lit(PAIR).alias("side"), F.col("row").alias("id"), F.col("column").alias("item"), "value", numbers,
            _block_of("row", row_blocks, 17).alias("rblock"), _block_of("column", column_blocks, 29).alias("cblock")))
    meeting = (F.col("rblock") * column_blocks + F.col("cblock")).alias("meeting")
    return (dealt.select("side", "id", "item", "value", "features", meeting)
            .repartitionById(row_blocks * column_blocks, "meeting").groupBy("meeting"))


def _vectors(table: pa.Table, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in rising order, and their vectors as rows of a matrix."""
    part = table.filter(pc.equal(table["side"], side))
    ids = part["id"].to_numpy()
    if not len(ids):
        return ids, np.zeros((0, 0))
    order = np.argsort(ids, kind="stable")
    return ids[order], pc.list_flatten(part["features"]).to_numpy().reshape(len(ids), -1)[order]


def _pairs(table: pa.Table, row_ids: np.ndarray, column_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.ChunkedArray]:
    """(row, column, value) of the pairs that have both vectors, by place."""
    part = table.filter(pc.equal(table["side"], PAIR))
    row, has_row = _places(row_ids, part["id"].to_numpy())
    column, has_column = _places(column_ids, part["item"].to_numpy())
    both = has_row & has_column
    return row[both], column[both], part["value"].filter(pa.array(both))


def _places(ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted id stands in the sorted ``ids``, and whether it is there."""
    at = np.minimum(np.searchsorted(ids, wanted.astype(ids.dtype)), len(ids) - 1)
    return at, ids[at] == wanted


def _at_least(scores: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the finite scores that reach their row's ``low``."""
    reached = scores >= np.maximum(low, np.finfo(scores.dtype).min)[:, None]
    return np.divmod(np.flatnonzero(reached), scores.shape[1])


def _products(a: np.ndarray, b: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Dot products of the given pairs; equal vectors give equal products."""
    out = np.empty(len(rows))
    for at in range(0, len(rows), 1 << 16):
        part = slice(at, at + (1 << 16))
        out[part] = (a[rows[part]] * b[columns[part]]).sum(axis=1)
    return out


TOPK_SCHEMA = "uid long, rid long, r double, rank int"


def block_top_k(users: DataFrame, items: DataFrame, k: int, seen: DataFrame | None = None,
                user_block_size: int = ROW_BLOCK, item_block_size: int = COLUMN_BLOCK) -> DataFrame:
    """Exact top-k items per user by dot product, as (uid, rid, r, rank) rows.

    ``users`` and ``items`` have (id, features).  Pairs of ``seen`` (uid, rid) are left
    out before the limit: each goes to the one group where its user meets its item, and
    is masked there.  Ties order by rid ascending.  Ranks are final where a user meets all
    items at once; with several item blocks, the k best of each are ranked again.
    """
    blocks = _row_blocks(users, users.count(), user_block_size), _block_count(items.count(), item_block_size)
    known = None if seen is None else seen.select(
        F.col("uid").alias("row"), F.col("rid").alias("column"), F.lit(None).cast("double").alias("value"))

    def score_block(table: pa.Table) -> pa.Table:
        (uids, u), (rids, m) = _vectors(table, ROW), _vectors(table, COLUMN)
        if not len(uids) or not len(rids):
            row, column, r = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
            uids = rids = row
        else:
            known_row, known_column, _ = _pairs(table, uids, rids)
            row, column, r = best_products(u, m, k, known_row, known_column)
        rank = np.arange(1, len(row) + 1) - np.searchsorted(row, row)
        return pa.table({"uid": uids[row], "rid": rids[column], "r": r, "rank": rank.astype(np.int32)})

    best = _meeting(users, items, known, *blocks).applyInArrow(score_block, TOPK_SCHEMA)
    return best if blocks[1] == 1 else top_k(best.drop("rank"), ["uid"], [F.desc("r"), F.asc("rid")], k)


def best_products(u: np.ndarray, m: np.ndarray, k: int, known_row: np.ndarray,
                  known_column: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, product): for each row of ``u`` its k greatest products with rows of ``m``, without the known pairs.

    Of equal products the first columns count.  Columns come in order of falling length:
    a product is at most the product of both lengths, so a row is done once the columns
    left are too short to beat its k-th best.
    """
    lengths = np.sqrt((m * m).sum(axis=1))
    by_length = np.argsort(-lengths, kind="stable")
    place = np.empty(len(m), dtype=np.int64)
    place[by_length] = np.arange(len(m))
    lengths, m32 = lengths[by_length], m[by_length].astype(np.float32)
    margin = (u.shape[1] + 4) * ROUNDING
    by_row = np.argsort(known_row, kind="stable")
    known_row, known_place = known_row[by_row], place[known_column[by_row]]
    found = []
    for start in range(0, len(u), PIECE):
        own = u[start:start + PIECE]
        own32, own_lengths = own.astype(np.float32), np.sqrt((own * own).sum(axis=1))
        a, b = np.searchsorted(known_row, [start, start + PIECE])
        order = np.argsort(known_place[a:b], kind="stable")
        masked_row, masked_place = known_row[a:b][order] - start, known_place[a:b][order]
        floor = np.full(len(own), -np.inf)
        best = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
        for first in range(0, len(m), PIECE):
            reach = own_lengths * lengths[first]
            slack = reach * margin
            open_rows = np.flatnonzero(~(floor > reach + slack))
            if not len(open_rows):
                break
            scores = own32[open_rows] @ m32[first:first + PIECE].T
            a, b = np.searchsorted(masked_place, [first, first + PIECE])
            at, is_open = _places(open_rows, masked_row[a:b])
            scores[at[is_open], masked_place[a:b][is_open] - first] = -np.inf
            if scores.shape[1] > k and np.isneginf(floor[open_rows]).any():
                least = np.partition(scores, -k, axis=1)[:, -k]
                floor[open_rows] = np.maximum(floor[open_rows], least - slack[open_rows])
            low = (floor - slack)[open_rows].astype(np.float32)
            row, column = _at_least(scores, np.nextafter(low, np.float32(-np.inf)))
            if not len(row):
                continue
            row, column = open_rows[row], by_length[column + first]
            best = tuple(map(np.concatenate, zip(best, (row, column, _products(own, m, row, column)))))
            order = np.lexsort((best[1], -best[2], best[0]))
            rank = np.arange(len(order)) - np.searchsorted(best[0][order], best[0][order])
            best = tuple(x[order[rank < k]] for x in best)
            last = rank[rank < k] == k - 1
            floor[best[0][last]] = best[2][last]
        found.append((best[0] + start, *best[1:]))
    return tuple(map(np.concatenate, zip(*found)))


def block_predictions(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """(uid, mid, score, prediction) for every row (uid, mid, score) of ``pairs`` with both vectors.

    Each row travels once and without vectors.
    """
    blocks = _row_blocks(users, users.count(), ROW_BLOCK), _block_count(items.count(), COLUMN_BLOCK)
    asked = pairs.select(F.col("uid").alias("row"), F.col("mid").alias("column"), F.col("score").cast("double").alias("value"))

    def predict(table: pa.Table) -> pa.Table:
        (uids, u), (mids, m) = _vectors(table, ROW), _vectors(table, COLUMN)
        if not len(uids) or not len(mids):
            return pa.table({"uid": pa.array([], "long"), "mid": pa.array([], "long"),
                             "score": pa.array([], "double"), "prediction": pa.array([], "double")})
        row, column, score = _pairs(table, uids, mids)
        return pa.table({"uid": uids[row], "mid": mids[column], "score": score, "prediction": _products(u, m, row, column)})

    return _meeting(users, items, asked, *blocks).applyInArrow(predict, "uid long, mid long, score double, prediction double")


def block_sums(pairs: DataFrame, items: DataFrame, users: int, user_block_size: int = ROW_BLOCK // 2,
               item_block_size: int = COLUMN_BLOCK) -> DataFrame:
    """(uid, n, sums): for each user and block of items, what a least-squares fit of the user's vector needs.

    ``pairs`` has one row (uid, mid, times, total) for each user and item: how often the
    user rated it, and the sum of these scores.  ``sums`` holds the upper triangle of the
    sum of ``times * v v'`` and then the sum of ``total * v``; ``n`` is the sum of ``times``.
    ``users`` is about how many users there are.  Pairs travel without vectors.
    """
    blocks = _row_blocks(items, users, user_block_size), _block_count(items.count(), item_block_size)
    asked = pairs.select(F.col("uid").alias("row"), F.col("mid").alias("column"), F.col("total").cast("double").alias("value"),
                         F.array(F.col("times").cast("double")).alias("features"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        mids, v = _vectors(table, COLUMN)
        part = table.filter(pc.equal(table["side"], PAIR))
        del table
        if not len(mids) or not len(part):
            return
        place, known = _places(mids, part["item"].to_numpy())
        order = np.argsort(part["id"].to_numpy(), kind="stable")
        order = order[known[order]]
        uid, place = part["id"].to_numpy()[order], place[order]
        times, total = pc.list_flatten(part["features"]).to_numpy()[order], part["value"].to_numpy()[order]
        upper = np.triu_indices(v.shape[1])
        starts = np.flatnonzero(np.r_[True, uid[1:] != uid[:-1]]) if len(uid) else np.zeros(0, dtype=np.int64)
        ends = np.r_[starts[1:], len(uid)]
        for at in range(0, len(starts), PIECE):
            sums, n = [], []
            for a, b in zip(starts[at:at + PIECE], ends[at:at + PIECE]):
                own = v[place[a:b]]
                sums.append(np.concatenate([((own.T * times[a:b]) @ own)[upper], total[a:b] @ own]))
                n.append(int(times[a:b].sum()))
            yield pa.RecordBatch.from_arrays([pa.array(uid[starts[at:at + PIECE]]), pa.array(n, pa.int64()),
                                              pa.array(sums, pa.list_(pa.float64()))], ["uid", "n", "sums"])

    return _meeting(None, items, asked, *blocks).applyInArrow(add_up, "uid long, n long, sums array<double>")


def block_cosine_lists(vectors: DataFrame, min_sim: float, row_block_size: int = ROW_BLOCK,
                       column_block_size: int = COLUMN_BLOCK) -> DataFrame:
    """(mid, recs): each id's other ids with cosine strictly above ``min_sim``, as (rid, r), best first.

    Zero vectors have no cosine and take no part; ids without a similar one have no row.
    Lists leave a group complete unless the vectors fill several column blocks, and a
    piece at a time, so a group never holds all of its lists.
    """
    length = norm(F.col("features"))
    units = vectors.where(length > 0).select("id", F.transform("features", lambda x: x / length).alias("features"))
    n = units.count()
    blocks = _row_blocks(units, n, row_block_size), _block_count(n, column_block_size)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        (mids, a), (rids, b) = _vectors(table, ROW), _vectors(table, COLUMN)
        del table
        if not len(mids) or not len(rids):
            return
        a32, b32 = a.astype(np.float32), b.astype(np.float32)
        low = np.full(PIECE, min_sim - (a.shape[1] + 4) * ROUNDING, dtype=np.float32)
        for i in range(0, len(a), PIECE):
            found = []
            for j in range(0, len(b), PIECE):
                scores = a32[i:i + PIECE] @ b32[j:j + PIECE].T
                row, column = _at_least(scores, low[:len(scores)])
                found.append((row + i, column + j))
            row, column = map(np.concatenate, zip(*found))
            sim = _products(a, b, row, column)
            kept = (sim > min_sim) & (mids[row] != rids[column])
            row, column, sim = row[kept], column[kept], sim[kept]
            order = np.lexsort((column, -sim, row))
            row, rid, sim = row[order], rids[column[order]], sim[order]
            starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else np.zeros(0, dtype=np.int64)
            recs = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(row)], pa.int32()),
                                            pa.StructArray.from_arrays([pa.array(rid, pa.int64()), pa.array(sim)], ["rid", "r"]))
            yield pa.RecordBatch.from_arrays([pa.array(mids[row[starts]], pa.int64()), recs], ["mid", "recs"])

    lists = _meeting(units, units, None, *blocks).applyInArrow(similar, "mid long, recs array<struct<rid:long,r:double>>")
    if blocks[1] == 1:
        return lists
    parts = F.flatten(F.collect_list("recs"))
    ordered = F.array_sort(F.transform(parts, lambda e: F.struct((-e["r"]).alias("far"), e["rid"].alias("rid"))))
    return lists.groupBy("mid").agg(ordered.alias("l")).select(
        "mid", F.transform("l", lambda e: F.struct(e["rid"].alias("rid"), (-e["far"]).alias("r"))).alias("recs"))
