"""Owner quarters, company first closes and zone growth by band on small
hand-built detail rows, odd ones included (ties, nulls, undated rows)."""

import datetime as dt
import math

from embudo.plans import breakdowns

SCHEMA = ("_seq long, IdEmpresa string, FolioEmpresa string, IdPropietario string, FolioPropietario string, "
          "IdOportunidad string, Zona string, RangoImporte string, Importe_MXN double, FechaCierre date, "
          "AnoCierre int, TrimestreCierre int")


def row(seq, company, owner, opp, zone, band, mxn, date):
    return (seq, company, None if company is None else f"Empresa {company}", owner,
            None if owner is None else f"Propietario {owner}", opp, zone, band, mxn, date,
            None if date is None else date.year, None if date is None else (date.month - 1) // 3 + 1)


def detail(spark):
    d = dt.date
    rows = [
        row(1, "A", "o1", "x1", "Norte", "Bajo", 100.0, d(2024, 3, 5)),
        row(2, "A", "o1", "x2", "Norte", "Bajo", 300.0, d(2024, 3, 5)),   # same date, later position
        row(3, "A", "o1", "x3", "Norte", "Alto", 600.0, d(2024, 11, 1)),
        row(4, "A", "o1", None, "Norte", None, -50.0, d(2023, 1, 9)),     # outside every band
        row(5, "B", "o2", "x5", "Sur", "Medio", 0.0, d(2023, 6, 1)),      # a year that sums to zero
        row(6, "B", "o2", "x6", "Sur", "Medio", 250.0, None),             # undated
        row(7, None, None, "x7", "Sur", "Medio", 400.0, d(2024, 2, 2)),   # no company, no owner
        row(8, "C", "o2", "x8", "Sur", "Bajo", 10.0, d(2022, 12, 31)),
        row(0, "C", "o2", "x9", "Sur", "Bajo", 20.0, None),               # earliest position but undated
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_company_first_close(spark):
    got = {r.IdEmpresa: r for r in breakdowns.company_first_close_of(detail(spark)).collect()}
    assert set(got) == {"A", "B", "C"}
    a = got["A"]
    assert (a.FechaPrimerCierre, a._seq, a.IdOportunidad, a.Importe_MXN, a.cierres) == (dt.date(2023, 1, 9), 4, None,
                                                                                         -50.0, 4)
    assert (got["B"]._seq, got["B"].cierres, got["B"].AnoCierre, got["B"].MesCierre) == (5, 1, 2023, 6)
    assert (got["C"]._seq, got["C"].FolioEmpresa) == (8, "Empresa C")


def test_company_first_close_ties_by_position(spark):
    rows = detail(spark).where("_seq IN (1, 2)")
    (only,) = breakdowns.company_first_close_of(rows).collect()
    assert (only._seq, only.IdOportunidad, only.cierres) == (1, "x1", 2)


def test_owner_revenue_by_quarter(spark):
    got = {(r.IdPropietario, r.AnoCierre, r.TrimestreCierre): (r.filas, r.IngresoTotal, r.participacion)
           for r in breakdowns.owner_revenue_by_quarter_of(detail(spark)).collect()}
    assert got[("o1", 2024, 1)] == (2, 400.0, 0.4)
    assert got[("o1", 2024, 4)] == (1, 600.0, 0.6)
    assert got[("o1", 2023, 1)] == (1, -50.0, 1.0)
    assert got[("o2", 2023, 2)] == (1, 0.0, None)
    assert got[("o2", 2022, 4)] == (1, 10.0, 1.0)
    assert len(got) == 5


def test_zone_growth_by_band(spark):
    got = {(r.Zona, r.RangoImporte): (r.Importe_2023, r.Importe_2024, r.Crecimiento_pct)
           for r in breakdowns.zone_growth_by_band_of(detail(spark)).collect()}
    assert got[("Norte", "Bajo")] == (0.0, 400.0, math.inf)
    assert got[("Norte", "Alto")] == (0.0, 600.0, math.inf)
    assert got[("Norte", None)] == (-50.0, 0.0, -100.0)
    assert got[("Sur", "Medio")][:2] == (0.0, 400.0)
    assert got[("Sur", "Bajo")][:2] == (0.0, 0.0) and math.isnan(got[("Sur", "Bajo")][2])
    assert len(got) == 5


def test_company_retention(spark):
    d = dt.date
    extra = spark.createDataFrame([
        row(10, "D", "o3", "x10", "Sur", "Bajo", 70.0, d(2024, 5, 5)),    # new in Sur
        row(11, "E", "o3", "x11", "Este", "Bajo", 5.0, d(2024, 8, 1)),    # zone with no 2023 companies
        row(12, "A", "o1", "x12", "Sur", "Bajo", 9.0, d(2023, 7, 7)),     # A lost in Sur, kept in Norte
    ], SCHEMA)
    rows = detail(spark).unionByName(extra)
    got = {r.Zona: r.asDict() for r in breakdowns.company_retention_of(rows).collect()}
    assert set(got) == {"Norte", "Sur", "Este"}
    norte, sur, este = got["Norte"], got["Sur"], got["Este"]
    assert (norte["empresas_2023"], norte["empresas_2024"], norte["retenidas"], norte["perdidas"], norte["nuevas"]) \
        == (1, 1, 1, 0, 0)
    assert (norte["ingreso_retenido"], norte["tasa_retencion"]) == (1000.0, 1.0)
    assert (sur["empresas_2023"], sur["empresas_2024"], sur["retenidas"], sur["perdidas"], sur["nuevas"]) \
        == (2, 1, 0, 2, 1)
    assert (sur["ingreso_perdido"], sur["ingreso_nuevo"], sur["tasa_retencion"]) == (9.0, 70.0, 0.0)
    assert (este["empresas_2023"], este["nuevas"], este["ingreso_nuevo"], este["tasa_retencion"]) == (0, 1, 5.0, None)


def test_zone_currency_exposure(spark):
    rows = spark.createDataFrame([
        ("Norte", 2024, "USD", 10.0, 200.0),
        ("Norte", 2024, "USD", 5.0, 100.0),
        ("Norte", 2024, "MXN", 100.0, 100.0),
        ("Norte", 2023, "EUR", 1.0, 22.0),
        ("Sur", 2024, "MXN", 50.0, 50.0),
        ("Sur", 2024, "USD", -2.5, -50.0),     # the zone's year sums to zero
        ("Sur", None, "USD", 9.0, 180.0),      # undated
    ], "Zona string, AnoCierre int, TipoDivisaAjuste string, Importe double, Importe_MXN double")
    got = {(r.Zona, r.AnoCierre, r.TipoDivisaAjuste): (r.filas, r.ImporteOriginal, r.IngresoTotal, r.participacion)
           for r in breakdowns.zone_currency_exposure_of(rows).collect()}
    assert got[("Norte", 2024, "USD")] == (2, 15.0, 300.0, 0.75)
    assert got[("Norte", 2024, "MXN")] == (1, 100.0, 100.0, 0.25)
    assert got[("Norte", 2023, "EUR")] == (1, 1.0, 22.0, 1.0)
    assert got[("Sur", 2024, "USD")] == (1, -2.5, -50.0, None)
    assert len(got) == 5


def test_owner_win_concentration(spark):
    rows = spark.createDataFrame([
        ("o1", "A", 50.0), ("o1", "B", 30.0), ("o1", "C", 10.0), ("o1", "D", 10.0), ("o1", "B", 0.0),
        ("o1", None, 100.0),                   # no company: counts toward the owner's revenue only
        ("o2", "A", 5.0), ("o2", "E", -5.0),   # revenue sums to zero
        ("o3", None, 7.0),                     # no company at all
        (None, "A", 99.0),                     # no owner
    ], "IdPropietario string, IdEmpresa string, Importe_MXN double")
    got = {r.IdPropietario: (r.empresas, r.IngresoTotal, r.IngresoTop3, r.participacion_top3)
           for r in breakdowns.owner_win_concentration_of(rows.repartition(3)).collect()}
    # Top three of o1: A 50, B 30, then C over D on the company id tie.
    assert got["o1"] == (4, 200.0, 90.0, 0.45)
    assert got["o2"] == (2, 0.0, 0.0, None)
    assert got["o3"] == (0, 7.0, 0.0, 0.0)
    assert set(got) == {"o1", "o2", "o3"}
