"""Score text quality by how well two zstandard dictionaries compress a text.

One dictionary is built from texts labelled good, the other from texts labelled
bad.  A text that reads like one of the groups compresses better with that
group's dictionary.  The difference of the two compressed sizes per byte, and
the compression ratio itself (junk often repeats), become a probability through
a calibration on labelled texts the dictionaries have not seen.

A text is compressed in pieces, each with the dictionary alone, and the sizes
are added up.  In one stream the text's own history would replace the
dictionary after a few kilobytes, and long texts would all look alike.

Defined cases: null and empty texts count as the least compressible difference
of zero, so they too get a score; without labels of both kinds every score is
the share of good labels (or 0.5).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.calibration import Calibration

DICTIONARY_BYTES = 1 << 16
LEVEL = 3
#: A text is compressed in equal pieces of at most so many bytes.
PIECE_BYTES = 4096


class CompressionClassifier:
    """Fitted on (text, label) pairs, label 1 for good; picklable."""

    def __init__(self, samples: Sequence[tuple[str, int]]):
        labels = np.array([y for _, y in samples], dtype=float)
        self.base = float(labels.mean()) if len(labels) else 0.5
        self.dictionaries, self.calibration = None, None
        built, held = samples[::2], samples[1::2]
        parts = [[t.encode("utf-8", "surrogatepass") for t, y in built if y == kind] for kind in (1, 0)]
        if min(map(len, parts)) < 8 or len({y for _, y in held}) < 2:
            return
        self.dictionaries = [_dictionary(part) for part in parts]
        self.calibration = Calibration(self.inputs([t for t, _ in held]), np.array([y for _, y in held]))

    def inputs(self, texts: Sequence[str | None]) -> np.ndarray:
        tools = [zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
            write_checksum=False, write_dict_id=False) for d in self.dictionaries]
        rows = []
        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass")
            parts = _pieces(data)
            good, bad = (sum(len(tool.compress(part)) for part in parts) for tool in tools)
            size = max(len(data), 1)
            rows.append(((bad - good) / size, np.log(min(good, bad) / size)) if data else (0.0, 0.0))
        return np.array(rows, dtype=float).reshape(-1, 2)

    def __call__(self, texts: Sequence[str | None]) -> np.ndarray:
        if self.calibration is None:
            return np.full(len(texts), self.base)
        return self.calibration(self.inputs(texts))


def _pieces(data: bytes) -> list[bytes]:
    count = -(-len(data) // PIECE_BYTES)
    cuts = [len(data) * i // count for i in range(count + 1)] if count else []
    return [data[start:end] for start, end in zip(cuts, cuts[1:])]


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; where the samples are too small to train on, their last bytes serve as one."""
    size = min(DICTIONARY_BYTES, max(256, sum(map(len, samples)) // 8))
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def score_texts(documents: DataFrame, model, id_cols: Sequence[str], text_col: str = "text") -> DataFrame:
    """``id_cols`` plus ``score``, the model's value for each whole text."""
    kept = documents.select(*id_cols, F.col(text_col).alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model(batch.column(len(id_cols)).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(id_cols)], pa.array(scores, pa.float64())], [*id_cols, "score"])

    kinds = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in id_cols)
    return kept.mapInArrow(run, f"{kinds}, score double")


def good_texts(documents: DataFrame, model: CompressionClassifier, least: float, text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, whose text scores at least ``least``."""
    place = documents.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model(batch.column(place).to_pylist()) >= least, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
