"""Find benchmark items in documents, also with small edits, and drop such documents.

An item may differ from a passage by an edit budget: a share of its length in
inserted, deleted or changed characters.  Cut into one more piece than the
budget allows edits, at least one piece must survive unchanged.  One automaton
looks for the pieces of all items in a single pass over a text; around each hit,
Myers' bit-parallel algorithm computes the edit distance of the whole item.

The items are taken in blocks of bounded size, each a pass over the documents, so
no task holds more than one block.  A search writes one block's matches before it
reads the next block.

Letter case and the amount of white space do not count.  Items below
``LEAST_CHARS`` characters are found only word for word, without edits.  Any text
may contain them by chance, so by default they are reported but do not remove a
document.  Defined cases: null and empty documents contain nothing; null and empty
items match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reelrank.llm.common import staged

#: Shorter items say little about where a text comes from.
LEAST_CHARS = 25
#: Characters of items that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def item_blocks(items: DataFrame, id_col: str, text_col: str, least_chars: int = 1) -> Iterator[list[tuple]]:
    """(id, normalised text) of items of at least ``least_chars``, in blocks of about ``BLOCK_CHARS`` characters."""
    block, size = [], 0
    for key, text in items.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        text = normalised(text)
        if len(text) >= max(least_chars, 1):
            block.append((key, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def least_distance(pattern: str, text: str) -> int:
    """The smallest edit distance between ``pattern`` and any stretch of ``text``."""
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    everything, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    plus, minus, distance = everything, 0, len(pattern)
    least = distance
    for char in text:
        equal = places.get(char, 0)
        vertical = equal | minus
        horizontal = ((equal & plus) + plus ^ plus) | equal
        up, down = minus | ~(horizontal | plus) & everything, plus & horizontal
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
            least = min(least, distance)
        up, down = up << 1 & everything, down << 1 & everything
        plus, minus = down | ~(vertical | up) & everything, up & vertical
    return least


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no letter or digit continues ``text[start:end]`` on either side."""
    return not (text[max(start - 1, 0):start].isalnum() or text[end:end + 1].isalnum())


class ItemFinder:
    """Finds a block of items in texts."""

    def __init__(self, items: list[tuple], edits: float):
        self.items = items
        self.budgets = [int(len(text) * edits) if len(text) >= LEAST_CHARS else 0 for _, text in items]
        self.pieces = ahocorasick.Automaton()
        found: dict[str, list[tuple[int, int]]] = {}
        for number, ((_, text), budget) in enumerate(zip(items, self.budgets)):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                found.setdefault(text[start:end], []).append((number, end))
        for piece, places in found.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def __call__(self, text: str | None) -> dict[int, int]:
        """Item number to edit distance, for the items within their budget."""
        text, spans, near = normalised(text), {}, {}
        for at, places in self.pieces.iter(text):
            for number, end in places:
                budget, start = self.budgets[number], at + 1 - end
                if len(self.items[number][1]) < LEAST_CHARS:
                    if _stands_alone(text, start, at + 1):
                        near[number] = 0
                    continue
                low, high = max(0, start - budget), start + len(self.items[number][1]) + budget
                own = spans.setdefault(number, [])
                if own and low <= own[-1][1]:  # overlapping surroundings are searched once
                    own[-1][0], own[-1][1] = min(low, own[-1][0]), max(high, own[-1][1])
                else:
                    own.append([low, high])
        for number, own in spans.items():
            item = self.items[number][1]
            distance = 0 if item in text else min(least_distance(item, text[low:high]) for low, high in own)
            if distance <= self.budgets[number]:
                near[number] = distance
        return near


def find_items(documents: DataFrame, items: DataFrame, edits: float = 0.08, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """(id, item, distance): one row for each item that a document contains within ``edits`` of its length."""
    kinds = [documents.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType.simpleString()]
    schema = f"id {kinds[0]}, item {kinds[1]}, distance int"
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = documents.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, item_col, item_text):
        matches = texts.mapInArrow(_matches(block, edits, to_arrow_type(items.schema[item_col].dataType)), schema)
        found = found.unionByName(staged(matches, "found-items"))
    return found


def _matches(block: list[tuple], edits: float, kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(block, edits)
        for batch in batches:
            rows = [(i, number, distance) for i, text in enumerate(batch.column(1))
                    for number, distance in finder(text.as_py()).items()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array([i for i, _, _ in rows], pa.int64())),
                pa.array([block[number][0] for _, number, _ in rows], kind),
                pa.array([distance for _, _, distance in rows], pa.int32())], ["id", "item", "distance"])
    return run


def without_items(documents: DataFrame, items: DataFrame, edits: float = 0.08, text_col: str = "text",
                  item_col: str = "item_id", item_text: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """The documents, all columns kept, that contain none of the items of at least ``least_chars`` characters."""
    place = documents.columns.index(text_col)
    for block in item_blocks(items, item_col, item_text, least_chars):
        documents = documents.mapInArrow(_clean(block, edits, place), documents.schema)
    return documents


def _clean(block: list[tuple], edits: float, place: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(block, edits)
        for batch in batches:
            yield batch.filter(pa.array([not finder(text.as_py()) for text in batch.column(place)], pa.bool_()))
    return run
