"""Hard negatives against a plain search over all rows. Vectors are made up."""

import math

import numpy as np
from pyspark.sql import functions as F

from embudo.llm.hard_negatives import exact_scores, hard_negatives, primes_for, residues, search

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def expected(rows, anchors):
    known = [r for r in rows if None not in (r[0], r[1], r[2]) and all(x is not None and math.isfinite(x) for x in r[2])]
    known = [(i, label, [math.floor(256 * x) for x in vector]) for i, label, vector, _ in known]
    found = set()
    for anchor, group, vector in known:
        if anchor % anchors == 0:
            scored = [(-sum(map(int.__mul__, vector, v)), i, label) for i, label, v in known if len(v) == len(vector)]
            scored = sorted((s, i, label) for s, i, label in scored if i != anchor)
            for s, i, _ in [item for item in scored if item[2] == group][:5]:
                fits = [item for item in scored if item[2] != group and 50 * -s <= 100 * -item[0] <= 95 * -s][:3]
                found |= {(anchor, i, rank, other, -s, -score) for rank, (score, other, _) in enumerate(fits, 1)}
    return found


def test_negatives_match_a_plain_search(spark):
    random = np.random.default_rng(2)
    rows = [(i, i % 4, (random.integers(-3, 4, 6) / 4 + 0.5).tolist(), "x") for i in range(300)]  # many equal scores
    rows += [(i, i % 2, (random.standard_normal(3) * 30_000).tolist(), "x") for i in range(300, 340)]
    odd = [None, [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [], [0.0] * 6]
    rows += [(400 + i, 1, vector, "x") for i, vector in enumerate(odd)] + [(410, None, [1.0] * 6, "x"), (420, 9, [1.0] * 6, "x")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives(vectors, F.col("id") % 10 == 0)
    assert {tuple(row) for row in found.collect()} == expected(rows, 10)
    assert hard_negatives(vectors.limit(0), F.col("id") % 10 == 0).collect() == []


def test_groups_of_anchors_give_the_same(spark):
    rows = [(i, i % 2, 1, np.array([i * 7 % 30], np.int32).tobytes()) for i in range(100)]
    table = spark.createDataFrame(rows, "id long, label long, size long, vector binary")
    asked = table.where("id % 3 = 0").withColumns({"low": F.array(F.lit(10).cast("long")), "high": F.array(F.lit(500).cast("long"))})

    def best(group):
        found = search(table, asked, same_label=False, keep=2, bound=900, group=group).collect()
        by_anchor = {}
        for row in found:
            by_anchor.setdefault(row.anchor, []).append((-row.score, row.id))
        return {anchor: sorted(items)[:2] for anchor, items in by_anchor.items()}

    assert best(4) == best(1000) != {}


def test_scores_are_exact():
    random = np.random.default_rng(3)
    for largest in (2, 300, 1 << 22):
        left, right = (random.integers(-largest, largest + 1, (20, 64)) for _ in range(2))
        bound = 64 * largest**2
        primes = primes_for(64, bound)
        assert (exact_scores(residues(left, primes), residues(right, primes), primes) == left @ right.T).all()
