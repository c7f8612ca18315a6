"""Deals over time and combinations of attributes against plain loops. The rows
are made up for the tests."""

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

from embudo.plans.cubes import DRIVERS, change_drivers
from embudo.plans.deals import handovers, reentered, reentered_opportunities

SCHEMA = ("_seq long, IdOportunidad string, IdEmpresa string, IdPropietario string, Zona string, RangoImporte string, "
          "TipoDivisaAjuste string, FechaCierre date, AnoCierre int, Importe_MXN double")


def some_rows(seed, count=400):
    pick = random.Random(seed)
    rows = []
    for seq in range(count):
        date = pick.choice([None, *[dt.date(2023, 12, 20) + dt.timedelta(days=d) for d in range(25)]])
        amount = pick.choice([0.0, -5.0, 99.0, 100.0, 101.0, 1e20, 0.99, 1.0, 54321.99, 54870.7])
        rows.append((
            seq, pick.choice([None, *"abcdefgh"]), pick.choice([None, "E1", "E1", "E1", "e1 "]), pick.choice([None, "P1", "P2", "P3"]),
            pick.choice(["Z1", "Z2"]), pick.choice([None, "Bajo"]), pick.choice(["MXN", "USD"]), date, date and date.year, amount,
        ))
    return rows


def test_reentered_deals_match_all_pairs(spark):
    rows = some_rows(1)
    known = [r for r in rows if r[1] and r[2] and r[7] and r[9] > 0]
    first = {}
    for a, b in combinations(known, 2):
        low, high = sorted(Fraction(str(x[9])) for x in (a, b))
        if a[2] == b[2] and a[1] != b[1] and abs((a[7] - b[7]).days) <= 7 and (high - low) * 100 <= high:
            first.setdefault(b[0], (a[0], a[1], a[9]))
    found = reentered(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {row._seq: (row.previa_seq, row.previa_id, row.previa_MXN) for row in found} == first and first


def test_reentered_deals_deduplicate_the_export_once(spark, small):
    found = reentered_opportunities(spark, small)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet [_seq") == 1


def test_handovers_match_a_plain_loop(spark):
    rows = [r for r in some_rows(2) if r[9] < 1e10]
    expected, stretches = {}, {}
    for r in sorted((r for r in rows if r[2] and r[3] and r[7]), key=lambda r: (r[7], r[0])):
        own = stretches.setdefault(r[2], [])
        if not own or own[-1][1] != r[3]:
            own.append([r[0], r[3], 0.0])
        own[-1][2] += r[9]
    for own in stretches.values():
        expected |= {now[0]: (before[1], now[1], round(before[2], 3), round(now[2], 3)) for before, now in zip(own, own[1:])}
    found = handovers(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    got = {row._seq: (row.anterior, row.IdPropietario, round(row.Importe_antes, 3), round(row.Importe_despues, 3)) for row in found}
    assert got == expected and got


def test_drivers_match_a_full_search(spark):
    rows = [r for r in some_rows(3) if r[9] < 1e10]
    places = {"Zona": 4, "RangoImporte": 5, "TipoDivisaAjuste": 6, "IdPropietario": 3}
    volumes = {}
    for r in rows:
        for size in range(5) if r[8] else ():
            for chosen in combinations(DRIVERS, size):
                key = ("+".join(chosen) or "total", *[r[places[name]] if name in chosen else None for name in DRIVERS])
                volumes[key] = volumes.get(key, 0.0) + abs(r[9])
    total = volumes[("total", None, None, None, None)]
    expected = {key: round(volume, 3) for key, volume in volumes.items() if volume * 100 >= total * 5}
    found = change_drivers(spark.createDataFrame(rows, SCHEMA), least_percent=5).collect()
    assert {tuple(row)[:5]: round(row.volumen, 3) for row in found} == expected and len(expected) < len(volumes)
    assert change_drivers(spark.createDataFrame([], SCHEMA)).collect() == []
