import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from embudo.operators.dedup import dropped_rows, keep_first
from embudo.operators.numbering import number_rows, running_totals
from embudo.operators.ranking import top_n, top_n_per_group
from embudo.operators.tiers import tercile_classes


def test_number_rows_matches_sequential_numbering(spark):
    rng = random.Random(7)
    seqs = rng.sample(range(1_000_000), 3000)
    rows = [(s, ["a", "b", "c"][i % 3]) for i, s in enumerate(seqs)]
    df = spark.createDataFrame(rows, "s long, kind string").repartition(5)
    got = number_rows(df, ["s"], "n", by=["kind"], num_partitions=6).toPandas()
    for kind, grp in got.groupby("kind"):
        g = grp.sort_values("s")
        assert g["n"].tolist() == list(range(1, len(g) + 1))


def test_running_totals_match_cumulative_sum(spark):
    rng = random.Random(3)
    rows = [(f"k{i:04d}", float(rng.randint(-50, 500))) for i in range(800)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(3)
    got = running_totals(df, [F.col("v").desc(), F.col("k").asc()], "v", "pos", "run", num_partitions=4).toPandas()
    exp = pd.DataFrame(rows, columns=["k", "v"]).sort_values(["v", "k"], ascending=[False, True])
    got = got.sort_values("pos")
    assert got["k"].tolist() == exp["k"].tolist()
    assert got["pos"].tolist() == list(range(1, 801))
    assert all(abs(a - b) < 1e-6 for a, b in zip(got["run"], exp["v"].cumsum()))


def test_top_n_per_group_matches_full_sort(spark):
    rng = random.Random(11)
    rows = [(["z1", "z2", "z3"][rng.randint(0, 2)], f"c{i}", float(rng.randint(0, 50))) for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, c string, v double")
    order = [F.col("v").desc(), F.col("c").asc()]
    got = top_n_per_group(df, ["g"], order, 5, spread=F.col("c"), buckets=7).toPandas()
    exp = pd.DataFrame(rows, columns=["g", "c", "v"]).sort_values(["g", "v", "c"], ascending=[True, False, True])
    for g, grp in exp.groupby("g"):
        mine = got[got["g"] == g].sort_values("posicion")
        assert mine["c"].tolist() == grp["c"].head(5).tolist()
        assert mine["posicion"].tolist() == [1, 2, 3, 4, 5]
    best = top_n(df, order, 3).toPandas()
    assert best["c"].tolist() == exp.sort_values(["v", "c"], ascending=[False, True])["c"].head(3).tolist()


@pytest.mark.parametrize("values", [[10, 20, 20, 20, 50, 60], [5, 1, 4, 2, 3], list(range(1, 40)), [3.5, 1.25]])
def test_terciles_match_quantile_cut(spark, values):
    df = spark.createDataFrame([(f"o{i}", float(v)) for i, v in enumerate(values)], "o string, v double")
    got = {r.o: r.cls for r in tercile_classes(df, "v", "cls", ("Bajo", "Medio", "Top")).collect()}
    cut = pd.qcut(pd.Series([float(v) for v in values], index=[f"o{i}" for i in range(len(values))]),
                  q=3, labels=["Bajo", "Medio", "Top"])
    assert got == {k: str(v) for k, v in cut.items()}


@pytest.mark.parametrize("values", [[7.0], [4.0, 4.0, 4.0], [1.0, 1.0, 1.0, 2.0]])
def test_terciles_fail_on_repeated_edges(spark, values):
    df = spark.createDataFrame([(f"o{i}", v) for i, v in enumerate(values)], "o string, v double")
    with pytest.raises(ValueError):
        pd.qcut(pd.Series(values), q=3, labels=["Bajo", "Medio", "Top"])
    with pytest.raises(Exception, match="tercile edges"):
        tercile_classes(df, "v", "cls", ("Bajo", "Medio", "Top")).collect()


def test_dedup_keeps_earliest_and_audits(spark):
    rows = [(5, "a", None), (2, "a", None), (9, "a", "x"), (1, "b", "y"), (3, "b", "y"), (4, None, None), (8, None, None)]
    df = spark.createDataFrame(rows, "s long, p string, q string").repartition(3)
    kept = sorted(keep_first(df, "s").collect())
    assert [r.s for r in kept] == [1, 2, 4, 9]
    assert sorted(keep_first(keep_first(df, "s"), "s").collect()) == kept
    drops = sorted((r.s, r.kept_seq) for r in dropped_rows(df, "s").collect())
    assert drops == [(3, 1), (5, 2), (8, 4)]
