"""An eleven-row export whose results are worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from embudo.config import DETAIL_COLUMNS
from embudo.plans.cleaning import clean
from embudo.plans.detail import build_detail, enrich
from embudo.plans.growth import company_growth_of, owner_growth_of, zone_growth_of
from embudo.plans.summaries import company_density_of, owner_tiers_of, zone_density_of

COLUMNS = ["IdOportunidad", "IdEmpresa", "IdPropietario", "Zona", "TipoDivisaAjuste", "Importe", "FechaCierre",
           "Participantes"]
# Invented export rows: repeats, words, junk, padding, bad dates and null ids.
ROWS = [
    ("O9", "E7", "P3", "Zona 1", "MXN", "217000", "15/01/2023 10:00", "3"),
    ("O9", "E7", "P3", "Zona 1", "MXN", "217000", "15/01/2023 18:30", "3"),
    ("O2", "E7", "P3", " Zona 1 ", "usd", "21700", "5/4/2024 9:05", "Sin datos"),
    ("O3", "E1", "P1", "Zona 2", "EUR", "Five Thousand", "30/09/2023 12:00", "2"),
    ("O3", "E1", "P1", "Zona 2", "eur", "5000", "30/09/2023 12:00", "2"),
    ("O4", "E4", "P2", "", "GBP", "100", "31/12/2024 23:59", ""),
    ("O5", "E5", "P2", "Zona 3", "MXN", "pendiente", "01/07/2023 08:00", "4"),
    ("O6", "E6", "P4", "Zona 4", "MXN", "34000001", "31/02/2024 10:00", "1"),
    ("O7", "", "P1", "Zona 2", "MXN", "537000", "29/02/2024 10:00", "5"),
    ("", "E1", "P1", "Zona 2", "MXN", "-1000", "01/10/2024 10:00", "1"),
    ("O8", "E8", "P5", "Zona 5", "MXN", "600000", "01/06/2022 10:00", "6"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(ROWS)], ["_seq"] + COLUMNS)


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame([("MXN", 1.0), ("USD", 20.0), ("EUR", 22.0), ("GBP", 25.0)],
                                 "currency string, rate double")


@pytest.fixture(scope="module")
def detail(raw, rates):
    return build_detail(raw, rates).cache()


def test_detail_rows(detail):
    assert detail.columns == ["_seq", *DETAIL_COLUMNS]
    got = {r["_seq"]: r for r in detail.collect()}
    assert sorted(got) == [1, 3, 4, 5, 6, 7, 8, 9, 10, 11]
    expect = {
        1: ("1/1/1", "Zona 1", "Importante", 217000, "Bajo", "2023-01-15", 3),
        3: ("2/1/1", "Zona 1", "Importante", 434000, "Medio", "2024-04-05", 0),
        4: ("3/2/2", "Zona 2", "Importante", 110000, "Bajo", "2023-09-30", 2),
        5: ("3/2/2", "Zona 2", "Importante", 110000, "Bajo", "2023-09-30", 2),
        6: ("4/3/3", "Zona 6", "Otras", 2500, "Bajo", "2024-12-31", 0),
        7: ("5/4/3", "Zona 3", "Otras", 0, "Bajo", "2023-07-01", 4),
        8: ("6/5/4", "Zona 4", "Importante", 34000001, None, None, 1),
        9: ("7/6/2", "Zona 2", "Importante", 537000, "Medio", "2024-02-29", 5),
        10: ("8/2/2", "Zona 2", "Importante", -1000, None, "2024-10-01", 1),
        11: ("9/7/5", "Zona 5", "Otras", 600000, "Alto", "2022-06-01", 6),
    }
    for seq, (folios, zona, clase, mxn, rango, fecha, part) in expect.items():
        r = got[seq]
        numbers = "/".join(r[c].split(" ")[1] for c in ("FolioOportunidad", "FolioEmpresa", "FolioPropietario"))
        assert numbers == folios
        assert (r.Zona, r.ClasificacionZona, r.Importe_MXN, r.RangoImporte) == (zona, clase, mxn, rango)
        assert (None if r.FechaCierre is None else r.FechaCierre.isoformat()) == fecha
        assert r.Participantes == part
    assert got[3].TipoDivisaAjuste == "USD" and got[3].Importe_USD == 21700
    assert got[4].Importe_EUR == 5000 and got[8].AnoCierre is None and got[9].TrimestreCierre == 1


def test_zone_density_and_growth(detail):
    dens = {r.Zona: r for r in zone_density_of(detail).collect()}
    assert [(z, r.IngresoTotal, r.Oportunidades, r.DensidadIngreso) for z, r in
            sorted(dens.items(), key=lambda kv: kv[1].posicion)] == [
        ("Zona 4", 34000001, 1, 34000001), ("Zona 2", 756000, 3, 252000), ("Zona 1", 651000, 2, 325500),
        ("Zona 5", 600000, 1, 600000), ("Zona 6", 2500, 1, 2500), ("Zona 3", 0, 1, 0)]
    growth = {r.Zona: r for r in zone_growth_of(detail).collect()}
    assert set(growth) == set(dens)
    assert growth["Zona 2"].Importe_2023 == 220000 and growth["Zona 2"].Importe_2024 == 536000
    assert growth["Zona 2"].Crecimiento_pct == pytest.approx(143.6364, abs=1e-4)
    assert growth["Zona 1"].Crecimiento_pct == 100
    assert growth["Zona 6"].Crecimiento_pct == math.inf
    for z in ("Zona 4", "Zona 5", "Zona 3"):
        assert math.isnan(growth[z].Crecimiento_pct)
    assert {c for c in zone_growth_of(detail).columns if c.startswith("Importe_")} == {
        "Importe_2022", "Importe_2023", "Importe_2024"}


def test_owners_and_companies(detail):
    tiers = {r.IdPropietario: (r.IngresoTotal, r.Clasificacion) for r in owner_tiers_of(detail).collect()}
    assert tiers == {"P4": (34000001, "Top"), "P1": (756000, "Top"), "P3": (651000, "Medio"),
                     "P5": (600000, "Bajo"), "P2": (2500, "Bajo")}
    owner_growth = {r.IdPropietario: r.Crecimiento_pct for r in owner_growth_of(detail).collect()}
    assert set(owner_growth) == {"P1", "P2", "P3", "P5"}
    assert owner_growth["P1"] == pytest.approx(143.6364, abs=1e-4) and owner_growth["P2"] == math.inf
    companies = {r.IdEmpresa: (r.IngresoTotal, r.Oportunidades) for r in company_density_of(detail).collect()}
    assert companies == {"E6": (34000001, 1), "E7": (651000, 2), "E8": (600000, 1), None: (537000, 1),
                         "E1": (219000, 2), "E4": (2500, 1), "E5": (0, 1)}
    growth = {r.IdEmpresa: r.Crecimiento_pct for r in company_growth_of(detail).collect()}
    assert set(growth) == {"E7", "E8", "E1", "E4", "E5"}
    assert growth["E1"] == pytest.approx(-100.4545, abs=1e-4) and growth["E4"] == math.inf
    assert math.isnan(growth["E8"]) and math.isnan(growth["E5"]) and growth["E7"] == 100


def test_same_result_on_any_partitioning(raw, rates, detail):
    spread = raw.repartition(7)
    again = enrich(clean(spread), rates).select(detail.columns)
    assert sorted(again.collect()) == sorted(detail.collect())


def test_unknown_currency_fails_before_use(spark, raw, rates):
    bad = raw.withColumn("TipoDivisaAjuste", F.when(F.col("_seq") == 3, F.lit("JPY")).otherwise(F.col("TipoDivisaAjuste")))
    with pytest.raises(ValueError, match="JPY"):
        build_detail(bad, rates)
    padded = raw.withColumn("TipoDivisaAjuste", F.when(F.col("_seq") == 3, F.lit("USD ")).otherwise(F.col("TipoDivisaAjuste")))
    with pytest.raises(ValueError, match="USD "):
        build_detail(padded, rates)
    nulled = raw.withColumn("TipoDivisaAjuste", F.when(F.col("_seq") == 3, F.lit("NA")).otherwise(F.col("TipoDivisaAjuste")))
    with pytest.raises(ValueError, match="null"):
        build_detail(nulled, rates)
    lazily = enrich(clean(bad), rates).agg(F.sum("Importe_MXN"))
    with pytest.raises(Exception, match="unknown currency code"):
        lazily.collect()


def test_missing_required_column_is_named(spark, tmp_path, raw):
    from embudo.sources.tables import read_opportunities

    path = tmp_path / "opportunity_export.parquet"
    raw.drop("Zona").write.parquet(str(path))
    with pytest.raises(ValueError, match="Zona"):
        read_opportunities(spark, str(tmp_path))
