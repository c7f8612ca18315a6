"""Queries over the sample tables, checked against plain-Python versions of
their rules and against their own laws."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from embudo.plans import breakdowns, cleaning, detail, growth, questions, summaries
from embudo.sources.tables import read_opportunities

import brute


def raw_pandas(spark, root):
    return read_opportunities(spark, root).toPandas()


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, float) or isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


@pytest.fixture(scope="module")
def expected_small(spark, small):
    return brute.detail(raw_pandas(spark, small))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_clean_matches_rules(spark, request, which):
    root = request.getfixturevalue(which)
    expect = brute.clean(raw_pandas(spark, root))
    got = cleaning.clean_opportunities(spark, root).toPandas().sort_values("_seq").reset_index(drop=True)
    assert list(got.columns) == list(expect.columns)
    assert got["_seq"].tolist() == expect["_seq"].tolist()
    for c in got.columns:
        for a, b in zip(got[c].tolist(), expect[c].tolist()):
            a = None if a is pd.NaT or (a is not None and not isinstance(a, str) and pd.isna(a)) else a
            b = None if b is pd.NaT or (b is not None and not isinstance(b, str) and pd.isna(b)) else b
            assert close(a, b), (c, a, b)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_duplicates_and_profile_laws(spark, request, which):
    root = request.getfixturevalue(which)
    raw_rows = read_opportunities(spark, root).count()
    kept = cleaning.clean_opportunities(spark, root).count()
    dropped = cleaning.duplicate_rows(spark, root)
    assert raw_rows - dropped.count() == kept
    assert dropped.where(F.col("kept_seq") >= F.col("_seq")).count() == 0
    profile = cleaning.column_profile(spark, root).collect()
    assert all(r.no_nulos + r.nulos == r.filas == kept for r in profile)
    assert [r.posicion for r in profile] == list(range(1, 11))
    quality = {r.regla: r.filas for r in cleaning.data_quality_report(spark, root).collect()}
    assert len(quality) == 10 and quality["fila_duplicada"] == raw_rows - kept
    tokens = cleaning.null_token_counts(spark, root).groupBy("columna").agg(F.sum("filas").alias("n"))
    nulls_after = cleaning.apply_null_tokens(read_opportunities(spark, root))
    for r in tokens.collect():
        assert r.n == nulls_after.where(F.col(r.columna).isNull()).count()


def test_detail_matches_rules(spark, small, expected_small):
    got = detail.detail_rows(spark, small).toPandas().set_index("_seq").sort_index()
    exp = expected_small.set_index("_seq").sort_index()
    assert got.index.tolist() == exp.index.tolist()
    for c in got.columns:
        for a, b in zip(got[c].tolist(), exp[c].tolist()):
            a = None if (a is not None and not isinstance(a, str) and pd.isna(a)) else a
            b = None if (b is not None and not isinstance(b, str) and pd.isna(b)) else b
            assert close(a, b), (c, a, b)


def test_folio_laws(spark, odd):
    f = detail.entity_folios(spark, odd).toPandas()
    for kind, grp in f.groupby("kind"):
        nums = sorted(int(x.split(" ")[1]) for x in grp["folio"])
        assert nums == list(range(1, len(grp) + 1))
        by_first = grp.sort_values("first_seq")["folio"].str.split(" ").str[1].astype(int).tolist()
        assert by_first == sorted(by_first)
        assert grp["id"].isna().sum() <= 1


def test_odd_export_fails_on_null_currency(spark, odd):
    with pytest.raises(ValueError, match="unknown currency"):
        detail.build_detail(read_opportunities(spark, odd), spark.read.parquet(f"{odd}/fx_rates.parquet"))


def test_summaries_match_rules(spark, small, expected_small):
    d = expected_small
    zones = d.groupby("Zona").agg(IngresoTotal=("Importe_MXN", "sum"), Oportunidades=("IdOportunidad", "count"))
    got = {r.Zona: r for r in summaries.zone_density(spark, small).collect()}
    assert set(got) == set(zones.index)
    for z, r in got.items():
        assert close(r.IngresoTotal, zones.loc[z, "IngresoTotal"]) and r.Oportunidades == zones.loc[z, "Oportunidades"]
    order = sorted(got.values(), key=lambda r: r.posicion)
    assert all(a.IngresoTotal >= b.IngresoTotal for a, b in zip(order, order[1:]))

    owners = d.groupby("FolioPropietario")["Importe_MXN"].sum()
    qcut = pd.qcut(owners, q=3, labels=["Bajo", "Medio", "Top"])
    tiers = {r.FolioPropietario: r.Clasificacion for r in summaries.owner_tiers(spark, small).collect()}
    assert tiers == {k: str(v) for k, v in qcut.items()}

    top = {r.Zona for r in detail.top_zones(spark, small).collect()}
    assert top == set(d.loc[d["ClasificacionZona"] == "Importante", "Zona"])


def test_growth_matches_rules(spark, small, expected_small):
    d = expected_small[expected_small["IdEmpresa"].notna() & expected_small["AnoCierre"].notna()]
    per = d.groupby(["IdEmpresa", "AnoCierre"])["Importe_MXN"].sum().unstack(fill_value=0.0)
    got = growth.company_growth(spark, small).toPandas().set_index("IdEmpresa")
    assert set(got.index) == set(per.index)
    for cid, row in per.iterrows():
        for year in per.columns:
            assert close(got.loc[cid, f"Importe_{int(year)}"], row[year])
        assert close(got.loc[cid, "Crecimiento_pct"], brute.growth(row.get(2023, 0.0), row.get(2024, 0.0)))
    status = {(r.tabla, r.estado): r.filas for r in growth.growth_status_summary(spark, small).collect()}
    assert len(status) == 12
    assert sum(v for (t, _), v in status.items() if t == "empresas") == len(per)


def test_questions_match_rules(spark, small, expected_small):
    d = expected_small
    y24 = d[d["AnoCierre"] == 2024].groupby("Zona")["Importe_MXN"].sum()
    best = questions.best_zone_in_year(spark, small).collect()
    top = sorted(y24.items(), key=lambda kv: (-kv[1], kv[0]))[0]
    assert len(best) == 1 and best[0].Zona == top[0] and close(best[0].Importe_2024, top[1])

    fast = questions.fastest_growing_companies(spark, small).collect()
    assert [r.posicion for r in fast] == list(range(1, len(fast) + 1)) and len(fast) <= 10
    assert all(r.Importe_2023 > 0 for r in fast)
    assert all(a.Crecimiento_pct >= b.Crecimiento_pct for a, b in zip(fast, fast[1:]))

    weakest = d.groupby("Zona")["Importe_MXN"].sum().sort_index().idxmin()
    answer = questions.top_client_in_weakest_zone(spark, small).collect()
    assert all(r.Zona == weakest for r in answer)


def test_breakdown_laws(spark, small, expected_small):
    rollup = breakdowns.zone_year_rollup(spark, small).toPandas()
    total = rollup[rollup["nivel"] == "total"]["IngresoTotal"].iloc[0]
    assert close(total, expected_small["Importe_MXN"].sum())
    zones = rollup[rollup["nivel"] == "zona"].set_index("Zona")["filas"]
    cells = rollup[rollup["nivel"] == "zona_ano"].groupby("Zona")["filas"].sum()
    assert zones.sort_index().tolist() == cells.sort_index().tolist()
    mix = breakdowns.band_mix_by_zone(spark, small).toPandas().groupby("Zona")["participacion"].sum()
    assert all(abs(v - 1) < 1e-9 for v in mix)
    conc = breakdowns.company_revenue_concentration(spark, small).toPandas().sort_values("posicion")
    assert conc["posicion"].tolist() == list(range(1, len(conc) + 1))
    assert abs(conc["acumulada"].iloc[-1] - 1) < 1e-9
    top5 = breakdowns.top_companies_per_zone(spark, small).toPandas()
    per = expected_small[expected_small["IdEmpresa"].notna()].groupby(["Zona", "IdEmpresa"])["Importe_MXN"].sum()
    for zona, grp in per.groupby(level=0):
        best = sorted(((-v, k[1]) for k, v in grp.items()))[:5]
        mine = top5[top5["Zona"] == zona].sort_values("posicion")["IdEmpresa"].tolist()
        assert mine == [k for _, k in best]
    running = breakdowns.zone_month_running_total(spark, small).toPandas()
    for _, grp in running.groupby(["Zona", "AnoCierre"]):
        g = grp.sort_values("MesCierre")
        assert all(abs(a - b) < 1e-6 for a, b in zip(g["IngresoAcumulado"], g["IngresoMes"].cumsum()))
