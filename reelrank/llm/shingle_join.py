"""Join documents whose sets of word shingles are alike, exactly and without listing all pairs.

Two documents link when the Jaccard similarity of their sets reaches
``percent``.  The steps:

1. Every text becomes its set of distinct shingles.  Documents with the same set
   form a class and go on as one; copies are never paired.
2. Shingles are ordered with the frequent ones last.  Two sets that are alike
   share a shingle in their prefixes in this order, so rare shingles of the
   prefix serve as keys on their own.  A set whose prefix reaches the frequent
   shingles also gets combination keys: its frequent shingles are dealt into
   more groups than two similar sets can differ in, hence one non-empty group is
   the same in both, and its shingles together are the key.
   A set shares many of its rare shingles with a similar one; sets that share
   only a passage with others are told by that and left out.
3. Sets that share a key are compared by bit sketches.  A sketch never makes two
   sets look further apart than they are, so nothing similar is lost; chains of
   near sketches form clusters.
4. Each cluster's sets meet once, in blocks of bounded size, and exact
   intersection counts decide the links.

Only as many links leave a task as hold its groups together.

Defined cases: texts without words (null, empty, white space) have an empty set
and link with nothing; ids may be null or repeat, and rows with equal texts
always share a component.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import staged
from reelrank.llm.components import connected_components, local_components
from reelrank.llm.tokens import chunks, mix, shingle_sets

#: A shingle is frequent if so many documents have it; groups of sets to compare then don't grow with the corpus.
FREQUENT = 20
#: At most so many shingles are treated as frequent (8 bytes each go to every task); links do not depend on it.
MOST_FREQUENT = 250_000
#: A task reports the shingles that so many of its documents share, counting up to so many shingles at a time.
REPORTED, COUNTED = 3, 2_000_000
#: One more key for so many shingles of a set tells sets with a similar one from those that share a passage.
EXTENDED = 8
#: Sets that meet in one task, per block.
BLOCK = 1024


def _signature(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


class SharedShingles:
    """Counts in how many sets each shingle occurs; forgets the rarest when it holds too many."""

    def __init__(self):
        self.shingles, self.counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.waiting: list[np.ndarray] = []

    def add(self, sets: list[np.ndarray]) -> None:
        self.waiting += sets
        if sum(map(len, self.waiting)) > COUNTED:
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        new, more = np.unique(np.concatenate([self.shingles[:0], *self.waiting]), return_counts=True)
        both, counts = np.concatenate([self.shingles, new]), np.concatenate([self.counts, more])
        order = np.argsort(both, kind="stable")
        starts = np.flatnonzero(np.diff(both[order], prepend=~both[order][:1]) != 0)
        self.shingles = both[order][starts]
        self.counts = np.add.reduceat(counts[order], starts) if len(starts) else counts
        self.waiting = []
        while len(self.shingles) > 2 * COUNTED:
            often = self.counts > self.counts.min()
            self.shingles, self.counts = self.shingles[often], self.counts[often]
        return self.shingles, self.counts


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    common, names, kind = SharedShingles(), ["id", "n", "class", "shared", "counts"], None
    for batch in batches:
        kind = batch.column(0).type
        for first, texts in chunks(batch.column(1).to_pylist()):
            sets = shingle_sets(texts)
            common.add(sets)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_signature(s) for s in sets], pa.binary()),
                pa.nulls(len(sets), pa.list_(pa.int64())), pa.nulls(len(sets), pa.list_(pa.int64()))], names)
    if kind is not None:  # one more row for the task, without a size
        shingles, counts = common.total()
        often = counts >= REPORTED
        yield pa.RecordBatch.from_arrays([
            pa.nulls(1, kind), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
            pa.array([shingles[often].view(np.int64)], pa.list_(pa.int64())),
            pa.array([counts[often]], pa.list_(pa.int64()))], names)


def set_profiles(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, n, class, shared, counts): size and signature of each set.

    Rows without a size hold the shingles that documents of one task share.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _profiles, f"id {kind}, n long, class binary, shared array<long>, counts array<long>")


def frequent_shingles(profiles: DataFrame) -> np.ndarray:
    """Shingles that ``FREQUENT`` documents have: the ``MOST_FREQUENT`` most frequent ones, sorted."""
    found = (profiles.select(F.explode(F.arrays_zip("shared", "counts")).alias("x"))
             .groupBy("x.shared").agg(F.sum("x.counts").alias("documents")).where(F.col("documents") >= FREQUENT)
             .orderBy(F.desc("documents"), "shared").limit(MOST_FREQUENT).select("shared"))
    return np.sort(np.array([r[0] for r in found.collect()], dtype=np.int64).view(np.uint64))


def most_different(total: int | np.ndarray, percent: int):
    """In how many shingles two similar sets can differ, given the sum of their sizes."""
    return total * (100 - percent) // (100 + percent)


def size_levels(percent: int, most: int) -> np.ndarray:
    """Lower bounds of size levels; sets that are alike lie in the same level or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= most:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array([*bounds, bounds[-1] * 100 // percent + 1])


def combination_keys(frequent: np.ndarray, size: int, percent: int) -> list[np.ndarray]:
    """Keys made of several frequent shingles each, for the set's own size level and the next."""
    bounds, keys = size_levels(percent, size), []
    own = int(np.searchsorted(bounds, size, side="right")) - 1
    for level in (own, own + 1):
        differing = int(most_different(2 * (int(bounds[level + 1]) - 1), percent)) if level + 1 < len(bounds) else \
            int(most_different(2 * (int(bounds[level]) * 100 // percent), percent))
        salt = np.uint64((level + 1) * 0xD6E8FEB86659FD93 % (1 << 64))
        spread = mix(frequent ^ salt)
        group = spread % np.uint64(2 * differing + 1)
        order = np.argsort(group, kind="stable")
        used, starts = np.unique(group[order], return_index=True)
        keys.append(mix(np.add.reduceat(spread[order], starts) + used * np.uint64(0xA0761D6478BD642F) + salt)
                    if len(used) else used)
        if len(used) <= differing:  # an empty group may be all that two such sets have in common
            keys.append(mix(np.array([salt], dtype=np.uint64)))
    return keys


def join_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, int, int]:
    """(keys, how many of them to meet at, how many other sets must have as well).

    Similar sets have a key in common among those to meet at.  The single
    shingles go on beyond these: a similar set lacks only so many of them, so a
    set that shares fewer keys with any others has no similar one.
    """
    size = len(shingles)
    if not size:
        return shingles, 0, 1
    prefix = size - (size * percent + 99) // 100 + 1
    longer = prefix + size // EXTENDED
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        common = frequent[at] == shingles
        rare = shingles[~common][:longer]
        if len(rare) < prefix:
            keys = np.concatenate([rare, *combination_keys(shingles[common], size, percent)])
            return keys, len(keys), 1
    else:
        rare = shingles[:longer]
    return rare, prefix, max(1, len(rare) - prefix + 1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity bits: bit i tells whether an odd number of shingles falls on it.

    The bits in which two sketches differ never outnumber the shingles in which
    the sets differ.  Sketches have at least one bit per shingle, in powers of
    two from 256; the halves of a longer one fold together to the shorter length.
    """
    bits = max(256, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else 256
    odd = np.bincount((mix(shingles) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _keyed(frequent: np.ndarray, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(1).to_pylist()):
                sets = shingle_sets(texts)
                keys = [join_keys(s, frequent, percent) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sets)), pa.array([_signature(s) for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([k.view(np.int64) for k, _, _ in keys], pa.list_(pa.int64())),
                    pa.array([m for _, m, _ in keys], pa.int32()), pa.array([n for _, _, n in keys], pa.int32()),
                    pa.array([sketch(s).tobytes() for s in sets], pa.binary())],
                    ["id", "class", "n", "keys", "meet", "needed", "sketch"])
    return run


def near_pairs(group: np.ndarray, labels: np.ndarray, sizes: np.ndarray, sketches: list[bytes],
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of the same group (rows are sorted by it) and different labels whose sketches allow enough similarity."""
    lengths = np.array([len(s) for s in sketches]) // 8
    left, right = [], []
    for length in np.unique(lengths):
        rows = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        bits = np.zeros((len(rows), length), dtype=np.uint64)
        for i, row in enumerate(rows):
            own = np.frombuffer(sketches[row], dtype=np.uint64)
            bits[i] = own if len(own) == length else own[:length] ^ own[length:]
        of, label, size, short = group[rows], labels[rows], sizes[rows], lengths[rows] == length
        ends = np.searchsorted(of, of, side="right")
        at, step = np.arange(len(rows)), 1
        while True:
            at = at[at + step < ends[at]]
            if not len(at):
                break
            other = at + step
            small, large = np.minimum(size[at], size[other]), np.maximum(size[at], size[other])
            fits = (short[at] | short[other]) & (100 * small >= percent * large) & (label[at] != label[other])
            a, b = at[fits], other[fits]
            apart = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
            near = apart <= most_different(size[a] + size[b], percent)
            left.append(rows[a[near]])
            right.append(rows[b[near]])
            step += 1
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _spanning(classes: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """As few links between ``classes`` as keep the given ones' components."""
    names, node = np.unique(classes, return_inverse=True)
    root = local_components(node[a], node[b], len(names))
    linked = np.flatnonzero(root != np.arange(len(names)))
    return pd.DataFrame({"a": names[root[linked]], "b": names[linked]})


def _compare(percent: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            group = rows.groupby(["key", "low", "high"], sort=False).ngroup().to_numpy()
            a, b = near_pairs(group, rows["label"].to_numpy(), rows["n"].to_numpy(), rows["sketch"].tolist(), percent)
            return _spanning(rows["class"].to_numpy(), a, b)

        for frame in frames:
            if not len(frame):
                continue
            last = frame.iloc[-1]
            open_rows = ((frame["key"] == last["key"]) & (frame["low"] == last["low"])
                         & (frame["high"] == last["high"])).to_numpy()
            if open_rows.all():
                held.append(frame)
                continue
            yield links(pd.concat([*held, frame[~open_rows]]))
            held = [frame[open_rows]]
        if held:
            yield links(pd.concat(held))
    return run


def in_blocks(rows: DataFrame, count: str, item: str) -> DataFrame:
    """Add low, high: every two items of a group meet in a pair of blocks of about ``BLOCK`` items.

    A group of up to ``BLOCK`` items stays whole.
    """
    blocks = F.ceil(F.col(count) / BLOCK).cast("int")
    return (rows.withColumn("__own", F.pmod(F.xxhash64(item), blocks).cast("int"))
            .withColumn("__other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumns({"low": F.least("__own", "__other"), "high": F.greatest("__own", "__other")})
            .drop("__own", "__other"))


class IdMarks:
    """Tells which ids may be among the given ones, in 2 MB at most whatever their number."""

    PLACES = 1 << 24

    def __init__(self, ids: DataFrame):
        place = self.place(F.col(ids.columns[0]))
        words = (ids.select(place.alias("place"))
                 .groupBy((F.col("place") / 64).cast("int").alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).collect())
        self.words = np.zeros(self.PLACES // 64, dtype=np.int64)
        for word, bits in words:
            self.words[word] = bits

    def place(self, col: Column) -> Column:
        return F.pmod(F.xxhash64(col), F.lit(self.PLACES))

    def __call__(self, places: np.ndarray) -> np.ndarray:
        return self.words[places // 64] >> (places % 64) & 1 == 1


def _sets(marks: IdMarks):
    """Sets of the texts whose ids are marked; the few others among them drop out of the join that follows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(marks(batch.column(2).to_numpy())))
            for first, texts in chunks(batch.column(1).to_pylist()):
                sets = shingle_sets(texts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sets)), pa.array([_signature(s) for s in sets], pa.binary()),
                    pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "own", "shingles"])
    return run


def intersections(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many shingles every two of the sets share; worked out ``width`` shingles at a time."""
    sizes = [len(s) for s in sets]
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[column] > 1
    used, column = np.unique(column[shared], return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[shared][order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, len(used), width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        present = np.zeros((len(sets), min(width, len(used) - start)), dtype=np.float32)
        present[row[part], column[part] - start] = 1
        common += present @ present.T
    return common.astype(np.int64)


def _link(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
        common = intersections(sets)
        sizes = np.array([len(s) for s in sets])
        alike = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        return _spanning(rows["class"].to_numpy(), *np.nonzero(np.triu(alike, 1)))
    return run


def meeting_groups(sets: DataFrame) -> DataFrame:
    """(key, members, set): the groups of sets to compare, each group once.

    Only keys that several sets have go on.  Sets with too few of these have no similar
    one.  Two similar sets share many keys, and often nobody else has these; such keys
    stand for the same group, which is told by its members' hashes and kept once.
    """
    postings = sets.select("set", "meet", "needed", F.posexplode("keys").alias("at", "key")).select(
        "key", (F.col("set") * 2 + (F.col("at") < F.col("meet")).cast("int")).alias("member"), "needed")
    shared = staged(postings.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
    kept = postings.join(shared, "key").select("key", F.expr("member div 2").alias("set"), (F.col("member") % 2 == 1).alias("meets"), "needed")
    # a set has as many rows here as it has keys, which its size bounds
    rows = staged(kept.withColumn("own", F.count(F.lit(1)).over(Window.partitionBy("set")))
                  .where("own >= needed and meets").select("key", "set"), "meeting-sets")
    groups = (rows.groupBy("key").agg(F.bit_xor(F.xxhash64("set")).alias("group"), F.count(F.lit(1)).alias("members"))
              .where("members > 1"))
    return rows.join(groups, "key").select(F.col("group").alias("key"), "members", "set").distinct()


def near_sets(meeting: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between classes that connect all sets whose sketches are near.

    The members of a large family of near copies meet at many keys, in another choice
    each time.  So every set's largest group is compared first.  Of the other groups,
    only those are left whose members these links have not all brought together already,
    and in them only sets that are still apart are compared.
    """
    place = ["key", "low", "high"]
    rows = staged(meeting, "meeting-groups")
    largest = rows.groupBy("set").agg(F.max_by("key", F.struct("members", "key")).alias("key")).select("key").distinct()

    def compared(some: DataFrame) -> DataFrame:
        """Near sets of different labels."""
        known = some.join(sets.select("set", "class", "n", "sketch"), "set")
        return staged(in_blocks(known, "members", "class").select(*place, "class", "label", "n", "sketch")
                      .repartition(*place).sortWithinPartitions(*place)
                      .mapInPandas(_compare(percent), "a binary, b binary"), "near-sets")

    first = compared(rows.join(largest, "key", "left_semi").withColumn("label", F.col("set")))
    roots = first.groupBy(F.col("b").alias("class")).agg(F.min("a").alias("root"))
    labels = (sets.select("set", "class").join(roots, "class", "left")
              .select("set", F.xxhash64(F.coalesce("root", "class")).alias("label")))
    rest = rows.join(largest, "key", "left_anti").join(labels, "set")
    apart = staged(rest.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                   .where("low <> high").select("key"), "groups-apart")
    if apart.isEmpty():
        return first
    return first.unionByName(compared(rest.join(apart, "key", "left_semi")))


def similar_documents(documents: DataFrame, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every document.

    ``component_id`` is the smallest id reachable over links, the document's own included.
    """
    profiles = staged(set_profiles(documents, id_col, text_col), "shingle-profiles")
    classes = staged(profiles.where("n > 0").groupBy("class").agg(F.min("id").alias("first")), "shingle-classes")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = documents.schema[id_col].dataType.simpleString()
    keyed = texts.mapInArrow(_keyed(frequent_shingles(profiles), percent),
                             f"id {kind}, class binary, n long, keys array<long>, meet int, needed int, sketch binary")
    one_each = classes.withColumnRenamed("class", "known")
    sets = staged(keyed.join(one_each, (keyed["class"] == one_each["known"]) & keyed["id"].eqNullSafe(one_each["first"]))
                  .select(F.monotonically_increasing_id().alias("set"), "class", "n", "keys", "meet", "needed", "sketch"),
                  "shingle-keys")
    candidates = near_sets(meeting_groups(sets), sets, percent)
    clusters = connected_components(candidates)

    sized = clusters.groupBy("component").agg(F.count("*").alias("members"))
    wanted = staged(clusters.join(sized, "component").join(classes, clusters["node"] == classes["class"])
                    .select(F.col("component").alias("cluster"), "class", "members", "first"), "shingle-clusters")
    marks = IdMarks(wanted.select("first"))
    found = (texts.withColumn("place", marks.place(F.col("id"))).mapInArrow(_sets(marks), f"id {kind}, own binary, shingles binary"))
    exact = in_blocks(wanted.join(found, (found["own"] == wanted["class"]) & found["id"].eqNullSafe(wanted["first"]))
                      .select("cluster", "class", "members", "shingles"), "members", "class")
    links = exact.groupBy("cluster", "low", "high").applyInPandas(_link(percent), "a binary, b binary")
    joined = connected_components(links)

    groups = classes.join(joined, classes["class"] == joined["node"], "left").select(
        "class", "first", F.coalesce("component", "class").alias("component"))
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = staged(groups.join(least, "component").select(F.col("class").alias("known"), "component_id"), "components")
    return profiles.where("n is not null").join(named, profiles["class"] == named["known"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def one_of_each_group(documents: DataFrame, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, without those that a similar one with a larger id stands for.

    The largest id stays because line deduplication leaves a repeated line in the
    largest id that holds it; dropping that document would lose the line's last copy.
    Rows that repeat an id count as one document.  Rows without an id cannot be
    told apart and all stay.
    """
    found = similar_documents(documents.where(F.col(id_col).isNotNull()), percent, id_col, text_col)
    last = found.groupBy("component_id").agg(F.max("id").alias(id_col)).select(id_col)
    return (documents.join(last, id_col, "left_semi").dropDuplicates([id_col])
            .unionByName(documents.where(F.col(id_col).isNull())))
