"""Find toxic texts with a support vector machine on a subsequence string kernel.

Two words are alike when they share many three-letter subsequences; letters may
have others between them, at a price for every gap.  An insult with inserted
characters (``i.d.i.o.t``), doubled or exchanged letters therefore stays close to
its plain form.  Nyström landmarks (the telling words and a spread of ordinary
ones) turn the kernel into features for a linear machine.  Since that machine is
linear in the subsequences too, its weights fold into one table over three
letters, and a word costs a few table lookups instead of a kernel with every
landmark.  Both ends of a word take part like letters: a harmless stem and the
insult that continues it are then different words.

Training uses labelled sentences or longer texts.  A toxic text says only that
something in it is toxic, so the words that explain the toxic texts best are
found first; they are the positive examples, and words of clean texts the
negative ones.  A text's score comes from its most toxic words.

Letters of all alphabets count.  In scripts without spaces a whole sentence is one
word, so an insult inside it is not found.

Defined cases: null and empty texts have no words and get the lowest score;
without toxic examples every text does.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np

from reelrank.llm.calibration import Calibration
from reelrank.llm.tokens import Words, chunks, mix

#: Digits and signs that stand in for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
COMMON = 10.0  # clean words weigh by how many times more texts hold them
SPAN = 8       # a subsequence covers at most so many characters
DECAY = 0.75   # each character covered beyond the letters themselves costs this factor
START, END = 27, 28  # both ends of a word count as letters, so a stem differs from its longer forms
OTHERS = 13    # codes that the letters of all other alphabets share
LETTERS = END + OTHERS + 1  # 0 stands for every other character
TABLE = LETTERS ** 3

LETTER_RUNS = re.compile(r"[^\W\d_]+")
#: Single letters with the same sign between them.
SPELLED_OUT = re.compile(rb"(?<![^\s(\"'])[^\s.*_-]([ \t.*_-])[^\s.*_-](?:\1[^\s.*_-]){2,}(?![^\s.,;:!?)\"'])")

_CODE = np.zeros(256, dtype=np.int64)
_CODE[97:123] = np.arange(1, 27)
# Outside ASCII the last bytes of a letter tell it apart; their low five bits are the same for
# small and capital letters in Latin, Greek and Cyrillic.
_CODE[0x80:0xC0] = END + 1 + np.arange(64) % 32 % OTHERS
for _sign, _letter in LOOKALIKES.items():
    _CODE[ord(_sign)] = ord(_letter) - 96
_STEPS = [(j, k) for k in range(2, SPAN) for j in range(1, k)]


def subsequences(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(table index, weight) of the three-letter subsequences of words padded to one length, row by row."""
    index, weight = [], []
    for j, k in _STEPS:
        if k < length:
            a, b, c = codes[:, :length - k], codes[:, j:length - k + j], codes[:, k:]
            index.append((a * LETTERS + b) * LETTERS + c)
            weight.append(np.where((a > 0) & (b > 0) & (c > 0), DECAY ** (k - 2), 0.0))
    none = np.zeros((len(codes), 1))
    return np.concatenate([none.astype(np.int64), *index], axis=1), np.concatenate([none, *weight], axis=1)


def _norms(index: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Length of each row's feature vector, equal subsequences added up first."""
    order = np.argsort(index, axis=1)
    index, weight = np.take_along_axis(index, order, 1), np.take_along_axis(weight, order, 1)
    sums = np.cumsum(weight, axis=1)
    last = np.column_stack([index[:, 1:] != index[:, :-1], np.ones(len(index), dtype=bool)])
    ends = np.where(last, sums, 0.0)
    before = np.maximum.accumulate(ends, axis=1)
    total = ends - np.column_stack([np.zeros(len(index)), before[:, :-1]])
    return np.sqrt((np.where(last, total, 0.0) ** 2).sum(axis=1))


def features(words: Sequence[str]) -> np.ndarray:
    """Unit feature vectors (words x table) of a few words."""
    rows = np.zeros((len(words), TABLE), dtype=np.float32)
    for i, word in enumerate(words):
        codes = _CODE[np.frombuffer(word.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)]
        codes = np.concatenate([[START], codes, [END]])[None, :]
        index, weight = subsequences(codes, codes.shape[1])
        np.add.at(rows[i], index[0], weight[0])
    rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-9)[:, None]
    return rows


def _letters_only(texts: Sequence[str]) -> list[bytes]:
    return [" ".join(LETTER_RUNS.findall(t.lower())).encode() for t in texts]


def telling_words(samples: Sequence[tuple[str, int]], least: int = 3, purity: float = 0.8) -> dict[str, int]:
    """Words found almost only in toxic texts, and in how many different places there.

    Places are told apart by the neighbouring words, so the vocabulary of one
    toxic text does not count just because many copies of it are labelled.
    """
    counts = []
    for kind in (1, 0):
        places, hashes = [], []
        for _, part in chunks([t for t, y in samples if y == kind]):
            words = Words(_letters_only([t.decode("utf-8", "surrogatepass") for t in part]))
            around = np.concatenate([[np.uint64(0)], words.hash, [np.uint64(0)]])
            places.append(mix(around[:-2] + words.hash * np.uint64(3) + around[2:] * np.uint64(5)))
            hashes.append(words.hash)
        if not hashes:
            return {}
        _, once = np.unique(np.concatenate(places), return_index=True)
        counts.append(np.unique(np.concatenate(hashes)[once], return_counts=True))
    (toxic, often), (clean, rare) = counts
    at = np.minimum(np.searchsorted(clean, toxic), max(len(clean) - 1, 0))
    elsewhere = np.where(clean[at] == toxic, rare[at], 0) if len(clean) else np.zeros(len(toxic), dtype=int)
    chosen = (often >= least) & (often >= purity * (often + elsewhere))
    number, found = dict(zip(toxic[chosen].tolist(), often[chosen].tolist())), {}
    for _, part in chunks([t for t, y in samples if y]):
        words = Words(_letters_only([t.decode("utf-8", "surrogatepass") for t in part]))
        for i in np.flatnonzero(np.isin(words.hash, toxic[chosen])):
            found[words.data[words.start[i]:words.end[i]].tobytes().decode()] = number[int(words.hash[i])]
    return {w: k for w, k in sorted(found.items(), key=lambda x: (-x[1], x[0])) if len(w) > 2}


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 20) -> np.ndarray:
    """Weights (bias last) of a linear machine with squared hinge loss, by Newton steps on the active rows."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        on = y * (x @ w) < 1
        active = x[on] * cost[on][:, None]
        new = np.linalg.solve(ridge + active.T @ x[on], active.T @ y[on])
        if np.allclose(new, w):
            break
        w = new
    return w


def _mapped(words: Sequence[str], marks: np.ndarray, project: np.ndarray) -> np.ndarray:
    """Nyström features of ``words`` over the landmark vectors ``marks``."""
    used = np.flatnonzero(marks.any(axis=0))
    onto = marks[:, used].T @ project
    return np.concatenate([features(words[i:i + 250])[:, used] @ onto for i in range(0, len(words), 250)])


class ToxicityClassifier:
    """Fitted on (text, label) pairs, label 1 for toxic; picklable.

    ``landmarks`` words span the feature space.  Each of ``rounds`` adds the
    clean words that the machine so far takes for insults to its negatives and
    makes the worst of them landmarks.
    """

    def __init__(self, samples: Sequence[tuple[str, int]], landmarks: int = 400, negatives: int = 1500,
                 rounds: int = 3):
        self.table, self.bias, self.calibration = None, -1.0, None
        telling = telling_words(samples)
        if not telling:
            return
        positive, places = list(telling), np.array(list(telling.values()), dtype=float)
        counts = Counter(w for t, y in samples if not y for w in set(LETTER_RUNS.findall(t.lower())))
        clean = [w for w, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0])) if len(w) > 2]
        clean_words = Words([" ".join(clean).encode()], lower=False)
        negative, hard = clean[:negatives], []
        for _ in range(rounds):
            quarter = landmarks // 4
            marks = features([*positive[:2 * quarter], *hard[:quarter], *clean[:landmarks - 3 * quarter]])
            values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
            project = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
            known, other = _mapped(positive, marks, project), _mapped(negative, marks, project)
            y = np.repeat([1.0, -1.0], [len(known), len(other)])
            often = np.array([counts[w] for w in negative], dtype=float)
            cost = np.concatenate([places / places.sum() * len(other), np.clip(often / COMMON, 1, 10)])
            weights = _svm(np.concatenate([known, other]), y, 10 * cost)
            self.table, self.bias = (project @ weights[:-1]).astype(np.float32) @ marks, float(weights[-1])
            scores = self.word_scores(clean_words, np.arange(len(clean_words.start)))
            worst = [clean[i] for i in np.argsort(-scores, kind="stable")[:negatives // 2] if scores[i] > -1]
            seen = set(negative)
            new = [w for w in worst if w not in seen]
            if not new:
                break
            hard, negative = worst, [*negative, *new]
        self.calibration = Calibration(self.inputs([t for t, _ in samples]), np.array([y for _, y in samples]))

    def word_scores(self, words: Words, which: np.ndarray) -> np.ndarray:
        """The machine's value for the words at the positions ``which``."""
        scores = np.full(len(which), self.bias)
        codes = _CODE[words.data]
        letters = np.append(np.flatnonzero(codes), len(codes))
        first = letters[np.searchsorted(letters, words.start[which])]  # signs around a word are no part of it
        last = letters[np.searchsorted(letters, words.end[which]) - 1]
        sizes = np.maximum(last - first + 1, 0) + 2
        padded = np.where(sizes <= 32, (sizes + 3) // 4 * 4, 1 << np.ceil(np.log2(sizes)).astype(int))
        codes = np.append(codes, np.zeros(int(padded.max(initial=0)), dtype=np.int64))
        for length in np.unique(padded[sizes > 4]):
            group = np.flatnonzero((padded == length) & (sizes > 4))
            step = max(1, 400_000 // int(length * len(_STEPS)))
            for part in (group[i:i + step] for i in range(0, len(group), step)):
                at = np.arange(length)
                own = np.where(at < sizes[part][:, None] - 1, codes[first[part][:, None] - 1 + at], 0)
                own[:, 0], own[np.arange(len(part)), sizes[part] - 1] = START, END
                index, weight = subsequences(own, int(length))
                value = (self.table[index] * weight).sum(axis=1)
                promising = np.flatnonzero(value > 0)  # below that the norm cannot lift a word over the bias
                scores[part[promising]] += value[promising] / np.maximum(
                    _norms(index[promising], weight[promising]), 1e-9)
        return scores

    def inputs(self, texts: Sequence[str | None]) -> np.ndarray:
        """For each text its most toxic word's value."""
        rows = np.full((len(texts), 1), -2.0)
        for first, part in chunks(texts):
            words = Words(_spelled_out(part))
            if len(words.start):
                which, number = words.distinct()
                np.maximum.at(rows[:, 0], words.owner + first, np.maximum(self.word_scores(words, which)[number], -2.0))
        return rows

    def __call__(self, texts: Sequence[str | None]) -> np.ndarray:
        return np.zeros(len(texts)) if self.calibration is None else self.calibration(self.inputs(texts))


def _spelled_out(texts: list[bytes]) -> list[bytes]:
    """Append words written letter by letter (``i d i o t``, ``i.d.i.o.t``), joined, to their text."""
    return [b" ".join([t, *(m[0].replace(m[1], b"") for m in SPELLED_OUT.finditer(t))]) for t in texts]
