"""Key figures for every combination of dashboard filters. The rows are made up for the tests."""

from collections import defaultdict

from embudo.plans.cubes import FILTERS, SUBSETS, dashboard_figures, distinct_holders

SCHEMA = "Zona string, AnoCierre int, RangoImporte string, TipoDivisaAjuste string, Participantes double, IdOportunidad string, IdEmpresa string, IdPropietario string, Importe_MXN double"
ROWS = [
    (f"Z{n % 3}", None if n % 5 == 0 else 2020 + n % 4, None if n % 7 == 0 else "Alto", "MXN" if n % 2 else "USD", float(n % 3),
     f"O{n}", None if n % 11 == 0 else f"E{n % 13}", None if n % 4 == 0 else f"P{n * n % 6}", float(n))
    for n in range(200)
]


def test_figures_match_a_plain_loop(spark):
    groups = defaultdict(list)
    for row in ROWS:
        for chosen in SUBSETS:
            groups["+".join(chosen) or "total", *[v if name in chosen else None for name, v in zip(FILTERS, row)]].append(row)
    expected = {
        key: (len(rows), len(rows), len({r[6] for r in rows} - {None}), len({r[7] for r in rows} - {None}), sum(r[8] for r in rows))
        for key, rows in groups.items()
    }
    found = [tuple(row) for row in dashboard_figures(spark.createDataFrame(ROWS, SCHEMA)).collect()]
    assert len(found) == len(expected) and {row[:6]: row[6:] for row in found} == expected


def test_rows_are_not_multiplied_before_they_are_counted(spark):
    detail = spark.createDataFrame(ROWS, SCHEMA)
    assert "Expand" not in dashboard_figures(detail)._jdf.queryExecution().executedPlan().toString()
    parts = [distinct_holders(detail, "IdEmpresa", "n", bucket_rows=size).groupBy("nivel").sum("n") for size in (10, 10**6)]
    assert sorted(parts[0].collect()) == sorted(parts[1].collect())
