"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from routeprio.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, block string"


def plain(rows) -> set[tuple]:
    kept = {}
    for vec_id, vector, label in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            kept.setdefault(vec_id, (np.floor(256 * np.pad(np.array(vector, np.float32), (0, 11 - len(vector))).astype(float)), label))
    out = set()
    for anchor in [i for i in kept if i % 10 == 0]:
        own, label = kept[anchor]
        ranked = sorted((-int(own @ vector), i) for i, (vector, _) in kept.items() if i != anchor)
        for positive, positive_id in [(-s, i) for s, i in ranked if kept[i][1] == label][:5]:
            hard = [(-s, i) for s, i in ranked if kept[i][1] != label and 30 * positive <= -100 * s <= 90 * positive][:10]
            out |= {(anchor, positive_id, rank, i, positive, s) for rank, (s, i) in enumerate(hard, 1)}
    return out


def test_same_as_all_pairs(spark):
    source = np.random.default_rng(3)
    rows = [(i, source.normal(size=11).round(1).tolist(), int(source.integers(3))) for i in range(400)]
    rows += [(i + 400, rows[i % 3][1], rows[i % 3][2]) for i in range(60)]  # copies, so that scores tie
    rows += [(500, None, 1), (510, [0.5] * 11, None), (520, [float("nan")] * 11, 1), (None, [0.5] * 11, 1), (530, [0.5, None], 1),
             (540, [1.0, 2.0], 2), (550, [], 1), (560, [0.0] * 11, 0), (561, [-3.0] * 11, 0), rows[20]]
    frame = spark.createDataFrame([(*row, "s", "b") for row in rows], SCHEMA).repartition(4)
    found = [tuple(row) for row in hard_negatives.mine(frame, F.col("vec_id") % 10 == 0, block_rows=70).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows)
    assert set(map(tuple, hard_negatives.mine(frame, F.col("vec_id") % 10 == 0).collect())) == plain(rows)


def test_nothing_to_mine(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(none, F.col("vec_id") % 10 == 0).collect() == []
    alone = spark.createDataFrame([(10, [1.0], 1, "s", "b")], SCHEMA)
    assert hard_negatives.mine(alone, F.lit(True)).collect() == []
