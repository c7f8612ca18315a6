"""Follow-up lists and the quarantine load over rows made up for the tests."""

from embudo.plans import follow_up, quarantine

RAW = """_seq long, IdOportunidad string, IdEmpresa string, IdPropietario string, Zona string, TipoDivisaAjuste string,
         Importe string, FechaCierre string, Participantes string, Descripcion string"""
DETAIL = "Zona string, IdEmpresa string, IdPropietario string, Importe_MXN double, AnoCierre int, TrimestreCierre int"


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_won_back_companies_had_no_revenue_between(spark):
    detail = spark.createDataFrame([
        ("Norte", "back", "o", 5.0, 2022, 1), ("Sur", "back", "o", 7.0, 2024, 1),
        ("Norte", "back", "o", 0.1, 2023, 1), ("Sur", "back", "o", 0.2, 2023, 1), ("Sur", "back", "o", -0.3, 2023, 1),
        ("Norte", "stayed", "o", 5.0, 2022, 1), ("Sur", "stayed", "o", 1.0, 2023, 1), ("Norte", "stayed", "o", 5.0, 2024, 1),
        ("Norte", None, "o", 5.0, 2022, 1), ("Norte", None, "o", 5.0, 2024, 1), ("Norte", "undated", "o", 5.0, None, None),
    ], DETAIL)
    assert rows(follow_up.won_back(detail)) == [("Sur", "back", 0.0, 7.0)]


def test_streaks_run_across_years_and_end_at_quarters_without_revenue(spark):
    detail = spark.createDataFrame([
        ("Z", "c", "steady", 1.0, 2022, 4), ("Z", "c", "steady", 1.0, 2023, 1), ("Z", "c", "steady", 1.0, 2023, 2),
        ("Z", "c", "steady", 1.0, 2023, 3), ("Z", "c", "steady", -1.0, 2023, 3), ("Z", "c", "steady", 1.0, 2023, 4),
        ("Z", "c", "undated", 9.0, None, None), ("Z", "c", None, 9.0, 2023, 1),
    ], DETAIL)
    assert rows(follow_up.quarter_streaks(detail)) == [("steady", 3), ("undated", 0)]
    assert rows(follow_up.quarter_streaks(detail.limit(0))) == []


def test_id_variants_share_a_key(spark):
    ids = ["ab1", "AB1 ", " Ab1", "ab1", "only ", None]
    detail = spark.createDataFrame([("Z", c, "o", 2.0, 2023, 1) for c in ids], DETAIL)
    assert rows(follow_up.id_variants(detail)) == sorted(
        [("ab1", "AB1", 2, 4.0), ("AB1 ", "AB1", 1, 2.0), (" Ab1", "AB1", 1, 2.0)], key=str
    )


def test_quarantine_sets_bad_rows_aside_and_loads_the_rest(spark, tmp_path):
    good = ("a", "e", "p", "Norte", "mxn", "two hundred", "01/02/2023 10:00", "3", "d")
    raw = spark.createDataFrame([
        (1, *good), (2, *good), (3, "b", "e", "p", None, "XXX", "$5", "2023-02-01", "3", "d"),
        (4, "c", "e", "p", None, "USD", None, None, None, None), (5, "c", "e", "p", None, None, "1", None, None, None),
    ], RAW)
    rates = spark.createDataFrame([("MXN", 1.0), ("USD", 20.0)], "currency string, rate double")
    for _ in range(2):
        found = quarantine.load(raw, rates, str(tmp_path / "out"))
        assert sorted(map(tuple, found.collect())) == [
            (1, "cargada", [], 200.0), (2, "duplicada", [], None), (3, "cuarentena", ["divisa", "importe", "fecha"], None),
            (4, "cargada", [], 0.0), (5, "cuarentena", ["divisa"], None),
        ]
    aside = spark.read.parquet(str(tmp_path / "out" / "Cuarentena"))
    assert sorted(row.Importe for row in aside.collect()) == ["$5", "1"]
    assert spark.read.parquet(str(tmp_path / "out" / "Datos")).count() == 2
