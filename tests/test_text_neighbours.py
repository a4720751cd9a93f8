"""The best text matches of a few movies in one block."""

import numpy as np
import pyarrow as pa

from reelrank.operators.text_neighbours import best_matches


def _texts(rows):
    kinds = {"mid": pa.int64(), "words": pa.list_(pa.string()), "ws": pa.list_(pa.float64())}
    return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(kinds.items())})


def test_best_matches_add_up_shared_words():
    rated = _texts([(1, ["sea", "war"], [0.6, 0.8]), (2, ["sea"], [1.0]), (3, ["moon"], [1.0]), (4, ["sea"], [1.0])])
    new = _texts([(10, ["war", "sea", "fog"], [0.6, 0.64, 0.48]), (11, ["fog"], [1.0])])
    found = best_matches(new, rated, 2).to_pydict()
    assert (found["mid"], found["rid"]) == ([10, 10, 10], [1, 2, 4])  # equal ones stay for the final ranking
    assert np.allclose(found["sim"], [0.864, 0.64, 0.64])
    assert len(best_matches(new, rated.slice(0, 0), 2)) == 0 and len(best_matches(new.slice(0, 0), rated, 2)) == 0
