"""Identify a text's language by the probability of its words under unigram piece models.

The pieces are those of a fixed public byte-level vocabulary; nothing is added
to it.  Each language has its own piece probabilities, learned from labelled
texts by expectation maximisation.  A word's probability is the sum over all its
segmentations into pieces, which a forward pass computes exactly, so no single
segmentation has to be right.  Words are independent, hence every distinct word
of a batch is worked out once.  In scripts that put no spaces between words, a
"word" may be a whole text.  It is cut wherever no piece reaches across, which
leaves many short parts whose probabilities multiply.

Defined cases: texts that are null or have no letter are ``und`` with score 0.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tokens import Words, chunks, hash_sums, inverse_powers

LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"
SLOTS = 1 << 20       # of the table that finds pieces by their hash
MOST_KNOWN = 500_000  # words whose probabilities a task remembers
TRAINED_BYTES = 48    # longer words are not trained on
WHOLE_BYTES = 32      # longer words are worked out in parts


def read_pieces(path: str | None = None) -> list[bytes]:
    """Pieces of a vocabulary file with one base64 piece and its rank per line.

    Without a path, the multilingual file in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    single = [bytes([b]) for b in range(256)]  # so that every word has a segmentation
    return sorted({*single, *filter(None, pieces)})


def _hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    return (sums[ends] - sums[starts]) * inverse[starts]


def _slot(hashes: np.ndarray, probe: int) -> np.ndarray:
    """The top bits of a product depend on all bits of the hash."""
    spread = hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)
    return ((spread + np.uint64(probe)) & np.uint64(SLOTS - 1)).astype(np.int64)


class PieceTable:
    """Finds the piece that a stretch of bytes is, by hash."""

    def __init__(self, pieces: Sequence[bytes]):
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        self.lengths = np.unique([len(p) for p in pieces])
        sums = hash_sums(data)
        hashes = _hashes(sums, np.concatenate([[0], ends[:-1]]), ends, inverse_powers(len(sums)))
        self.count, self.hashes = len(pieces), np.append(hashes, np.uint64(0))
        self.slots = np.full(SLOTS, -1, dtype=np.int32)
        left = np.arange(self.count)
        self.probes = 0
        while len(left):  # colliding pieces move to the next slot
            at = _slot(hashes[left], self.probes)
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            left = left[self.slots[at] != left]
            self.probes += 1

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions in ``hashes`` that are pieces, their piece numbers)."""
        left, rows, pieces = np.arange(len(hashes)), [], []
        for probe in range(self.probes):
            slot = self.slots[_slot(hashes if probe == 0 else hashes[left], probe)]
            used = np.flatnonzero(slot >= 0)
            left, slot = left[used], slot[used]
            same = self.hashes[slot] == hashes[left]
            rows.append(left[same])
            pieces.append(slot[same])
            left = left[~same]
        return np.concatenate(rows), np.concatenate(pieces)


class _Lattice:
    """Pieces by place for stretches of bytes of one length."""

    def __init__(self, table: PieceTable, sums: np.ndarray, inverse: np.ndarray, starts: np.ndarray, length: int):
        self.length, self.count, self.longest = length, len(starts), int(table.lengths[-1])
        self.edges = []
        for size in map(int, table.lengths[table.lengths <= length]):
            places = length - size + 1
            at = (np.arange(places)[:, None] + starts).ravel()
            found, piece = table.find(_hashes(sums, at, at + size, inverse))
            order = np.argsort(found, kind="stable")
            place, row = np.divmod(found[order], self.count)
            cuts, piece = np.searchsorted(place, np.arange(places + 1)).tolist(), piece[order]
            self.edges += [(i, i + size, row[a:b], piece[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        self.edges.sort(key=lambda e: e[0])

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Log of the chances summed over all segmentations."""
        sums = np.zeros((self.length + 1, self.count, chances.shape[1]))
        sums[0] = 1
        scale, scaled = np.zeros(sums.shape[1:]), 0
        for i, j, row, piece in self.edges:
            if i >= scaled + 16:  # long stretches would underflow
                top = sums[i].copy()
                scale += np.log(top)
                sums[i:i + self.longest] /= top
                scaled = i
            sums[j, row] += sums[i, row] * chances[piece]
        return np.log(sums[-1]) + scale


class LanguageModel:
    """Piece probabilities by language, fitted on (text, language) pairs; picklable."""

    def __init__(self, samples: Sequence[tuple[str, str]], pieces: Sequence[bytes], steps: int = 3):
        self.languages = sorted({language for _, language in samples})
        self.table = PieceTable(pieces)
        lengths = np.array([len(p) for p in pieces], dtype=float)
        start = np.append(np.exp(-lengths), 0.0)[:, None]
        self.chances = np.repeat(start / start.sum(), max(1, len(self.languages)), axis=1)
        for _ in range(steps if self.languages else 0):
            expected = np.full(self.chances.shape, 0.1)
            for language, weights, lattice in self._training(samples):
                self._expect(expected[:, language], weights, lattice, language)
            expected[-1] = 0
            self.chances = expected / expected.sum(axis=0)
        self._forget()

    def _training(self, samples: Sequence[tuple[str, str]]) -> Iterator[tuple[int, np.ndarray, _Lattice]]:
        for number, language in enumerate(self.languages):
            for _, part in chunks([t.lower() for t, own in samples if own == language]):
                words = Words(part, lower=False)
                first, which = words.distinct()
                counts = np.bincount(which, minlength=len(first)).astype(float)
                for group, lattice in self._lattices(words, first, TRAINED_BYTES):
                    yield number, counts[group], lattice

    def _lattices(self, words: Words, first: np.ndarray, longest: int | None = None):
        """(numbers of words in ``first``, their lattice) for words, each with the space before it.

        Words up to ``longest`` bytes stay whole.  Without that limit, all words are given, long ones in parts.
        """
        data = np.where(np.isin(words.data, [9, 10, 11, 12, 13]), np.uint8(32), words.data)
        sums = hash_sums(data)
        inverse = inverse_powers(len(sums))
        owner, starts, ends = np.arange(len(first)), words.start[first] - 1, words.end[first]
        if longest is not None:
            fits = ends - starts <= longest
            owner, starts, ends = owner[fits], starts[fits], ends[fits]
        elif len(long := np.flatnonzero(ends - starts > WHOLE_BYTES)):
            part_of, part_starts, part_ends = self._parts(sums, inverse, starts[long], ends[long])
            owner, starts, ends = (np.concatenate([np.delete(whole, long), parts]) for whole, parts in (
                (owner, long[part_of]), (starts, part_starts), (ends, part_ends)))
        for length in np.unique(ends - starts):
            group = np.flatnonzero(ends - starts == length)
            yield owner[group], _Lattice(self.table, sums, inverse, starts[group], int(length))

    def _parts(self, sums: np.ndarray, inverse: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """(number of the stretch, start, end) of its parts: it is cut wherever no piece reaches across."""
        sizes = ends - starts
        of = np.repeat(np.arange(len(starts)), sizes)
        place = np.arange(len(of)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        # rises by one where a piece begins to reach across, and falls where it ends
        across = np.zeros(len(of) + 1, dtype=np.int64)
        for size in map(int, self.table.lengths[self.table.lengths > 1]):
            inside = np.flatnonzero(place + size <= ends[of])
            found = inside[self.table.find(_hashes(sums, place[inside], place[inside] + size, inverse))[0]]
            across += np.bincount(found + 1, minlength=len(across)) - np.bincount(found + size, minlength=len(across))
        cut = (np.cumsum(across)[:-1] == 0) | (place == starts[of])
        begins = place[cut]
        last = np.append(of[cut][1:] != of[cut][:-1], True)
        return of[cut], begins, np.where(last, ends[of[cut]], np.append(begins[1:], 0))

    def _expect(self, expected: np.ndarray, weights: np.ndarray, lattice: _Lattice, language: int) -> None:
        """Add how often each piece is expected in the words, by forward and backward sums."""
        chances = self.chances[:, language]
        before = np.zeros((lattice.length + 1, lattice.count))
        after = np.zeros_like(before)
        before[0], after[-1] = 1, 1
        for i, j, row, piece in lattice.edges:
            before[j, row] += before[i, row] * chances[piece]
        for i, j, row, piece in sorted(lattice.edges, key=lambda e: -e[0]):
            after[i, row] += after[j, row] * chances[piece]
        share = weights / np.maximum(before[-1], 1e-300)
        for i, j, row, piece in lattice.edges:
            found = before[i, row] * chances[piece] * after[j, row] * share[row]
            expected += np.bincount(piece, found, len(expected))

    def _word_logs(self, words: Words, first: np.ndarray) -> np.ndarray:
        """Log probability of distinct words (in order of their hash) by language; known words are looked up."""
        hashes, logs = words.hash[first], np.zeros((len(first), len(self.languages)))
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        new = self.known[at] != hashes
        logs[~new] = self.known_logs[at[~new]]
        fresh, found = np.flatnonzero(new), np.zeros((int(new.sum()), len(self.languages)))
        for group, lattice in self._lattices(words, first[fresh]):
            np.add.at(found, group, lattice.forward(self.chances))
        logs[fresh] = found
        if len(self.known) > MOST_KNOWN:
            self._forget()
        both = np.concatenate([self.known, hashes[fresh]])
        order = np.argsort(both, kind="stable")
        self.known, self.known_logs = both[order], np.concatenate([self.known_logs, found])[order]
        return logs

    def _forget(self) -> None:
        self.known = np.zeros(1, dtype=np.uint64)
        self.known_logs = np.zeros((1, len(self.languages)))

    def log_chances(self, texts: Sequence[str | None]) -> np.ndarray:
        """Log probability of each text in each language."""
        total = np.zeros((len(texts), len(self.languages)))
        for start, part in chunks([t and t.lower() for t in texts], 1 << 21):
            words = Words(part, lower=False)
            first, which = words.distinct()
            logs = self._word_logs(words, first)
            for k in range(len(self.languages)):
                total[start:start + len(part), k] = np.bincount(words.owner, logs[which, k], len(part))
        return total

    def __call__(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """(language, its probability among the known languages) for each text."""
        known = np.array([bool(t and LETTER.search(t)) for t in texts], dtype=bool) & bool(self.languages)
        if not known.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        logs = self.log_chances(texts)
        best = logs.argmax(axis=1)
        share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, share, 0.0))


def identify_languages(documents: DataFrame, model: LanguageModel, id_cols: Sequence[str],
                       text_col: str = "text") -> DataFrame:
    """``id_cols`` plus ``lang_pred`` and ``score`` for each whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = model(batch.column(len(id_cols)).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(id_cols)], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                [*id_cols, "lang_pred", "score"])

    kinds = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in id_cols)
    return documents.select(*id_cols, F.col(text_col).alias("__text")).mapInArrow(
        run, f"{kinds}, lang_pred string, score double")
