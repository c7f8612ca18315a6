"""Forecasts against a plain fold, and their error against a yearly mean."""

import datetime as dt

from embudo.plans.detail import detail_frame
from embudo.plans.forecast import SHARES, forecasts, zone_revenue_forecast


def level(months):
    best = None
    for share in SHARES:
        now, off = sum(months[:6]) / max(1, min(6, len(months))), 0.0
        for x in months:
            off, now = off + abs(x - now), now + share * (x - now)
        best = min(best or (off, now), (off, now))
    return best[1]


def test_forecasts_match_a_plain_fold(spark, small):
    rows = [(r.Zona, r.FechaCierre, r.Importe_MXN) for r in detail_frame(spark, small).collect() if r.FechaCierre]
    number = lambda day: day.year * 12 + day.month - 1
    first, last = (pick(number(day) for _, day, _ in rows) for pick in (min, max))
    series = {zone: [0.0] * (last - first + 1) for zone, _, _ in rows}
    for zone, day, amount in rows:
        series[zone][number(day) - first] += amount
    found = zone_revenue_forecast(spark, small).collect()
    assert len(found) == 6 * len(series)
    mine = theirs = 0.0
    for row in found:
        months, step = series[row.Zona], number(row.mes) - last
        expected = level(months[:-3] if step <= 0 else months)
        assert abs(row.Importe_previsto - expected) <= 1e-6 * max(1.0, abs(expected)) and row.mes.day == 1
        assert (row.parte, row.Importe_real is None) == (("prueba", False) if step <= 0 else ("futuro", True))
        if step <= 0:
            assert abs(row.Importe_real - months[step - 1]) < 1e-3
            mine, theirs = mine + abs(row.Importe_real - expected), theirs + abs(row.Importe_real - sum(months[-15:-3]) / 12)
    assert mine <= 1.25 * theirs


def test_short_histories(spark):
    schema = "Zona string, FechaCierre date, Importe_MXN double"
    one = spark.createDataFrame([("Z", dt.date(2024, 1, 31), 5.0), ("Y", None, 1.0)], schema)
    found = sorted((row.mes, row.Importe_real, row.Importe_previsto) for row in forecasts(one).where("parte = 'prueba'").collect())
    assert found == [(dt.date(2023, 11, 1), 0.0, 0.0), (dt.date(2023, 12, 1), 0.0, 0.0), (dt.date(2024, 1, 1), 5.0, 0.0)]
    assert forecasts(one.limit(0)).collect() == []
