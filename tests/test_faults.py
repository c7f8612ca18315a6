"""Inputs that once gave wrong answers. All rows are made up for the tests."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from embudo.config import REQUIRED_COLUMNS
from embudo.functions.numbers import count_value, words_to_number
from embudo.operators.tiers import tercile_classes
from embudo.plans import breakdowns, detail, follow_up, growth, questions, summaries
from embudo.sources.export_files import read_file_lines
from embudo.sources.rates import with_rate
from embudo.streaming.ingest import file_ingest_stream, read_ingested

SCHEMA = "_seq long, " + ", ".join(f"{name} string" for name in (*REQUIRED_COLUMNS, "Descripcion"))


def save(spark, tmp_path, rows, rates=(("MXN", 1.0), ("USD", 20.0))):
    """An export of rows given as dictionaries, and its rates, in a new folder."""
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    usual = {"TipoDivisaAjuste": "MXN", "Importe": "100", "FechaCierre": "01/02/2024 10:00", "Zona": "Zona 1"}
    full = [tuple((usual | row | {"_seq": i}).get(name) for name in names) for i, row in enumerate(rows)]
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{tmp_path}/opportunity_export.parquet")
    spark.createDataFrame(list(rates), "currency string, rate double").write.parquet(f"{tmp_path}/fx_rates.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("query", [
    growth.company_growth, questions.best_zone_in_year, breakdowns.company_close_span, breakdowns.company_retention,
])
def test_unknown_currency_fails_whatever_the_query_reads(spark, tmp_path, query):
    root = save(spark, tmp_path, [{"IdEmpresa": "EMP-1"}, {"TipoDivisaAjuste": "JPY", "FechaCierre": None}])
    with pytest.raises(ValueError, match="JPY"):
        query(spark, root).collect()


def test_empty_export_gives_no_rows(spark, tmp_path):
    root = save(spark, tmp_path, [])
    for query in (detail.entity_folios, growth.company_growth, growth.owner_growth, summaries.company_density):
        assert query(spark, root).collect() == []


def test_equal_totals_in_another_row_order_share_a_rank(spark, tmp_path):
    amounts = ["0.1", "0.2", "0.3", "1e9"]
    rows = [
        {"IdEmpresa": f"EMP-{company}", "IdOportunidad": f"OPP-{company}-{i}", "Importe": amounts[(i * (1 + 2 * (company % 2)) + company) % 4]}
        for i in range(4) for company in range(8)
    ]
    found = summaries.company_density(spark, save(spark, tmp_path, rows)).orderBy("posicion").collect()
    assert [row.IdEmpresa for row in found] == [f"EMP-{company}" for company in range(8)]


def test_many_rates_join_and_unclear_rates_fail(spark):
    codes = spark.createDataFrame([("C7",), ("X",), (None,)], "code string")
    rates = spark.range(1500).select(F.concat(F.lit("C"), "id").alias("currency"), F.col("id").cast("double").alias("rate"))
    assert {row.code: row.r for row in with_rate(codes, rates, F.col("code"), "r").collect()} == {"C7": 7.0, "X": None, None: None}
    twice = rates.unionByName(spark.createDataFrame([("C7", 8.0)], "currency string, rate double"))
    with pytest.raises(Exception, match="C7"):
        with_rate(codes, twice, F.col("code"), "r").collect()


def test_line_feed_after_a_number_is_no_number(spark):
    df = spark.createDataFrame([("123\n",), ("123",)], "x string")
    assert [row[0] for row in df.select(count_value("x")).collect()] == [0.0, 123.0]


def test_files_of_any_name_are_read_or_named(spark, tmp_path):
    for name in ("B.CSV", "c+d e.csv"):
        (tmp_path / name).write_text("a,b\n1,2\n")
    assert {row.file_name for row in read_file_lines(spark, str(tmp_path)).collect()} == {"B.CSV", "c+d e.csv"}
    (tmp_path / "_e.csv").write_text("a\n")
    with pytest.raises(ValueError, match="_e.csv"):
        read_file_lines(spark, str(tmp_path))


@pytest.mark.parametrize("hidden", ["_e.csv", ".e.CSV"])
def test_hidden_files_stop_the_ingest(spark, tmp_path, hidden):
    landing = tmp_path / "landing"
    landing.mkdir()
    header = "IdOportunidad,IdEmpresa,IdPropietario,Zona,TipoDivisaAjuste,Importe,FechaCierre,Participantes"
    row = "O1,E1,P1,Zona 1,MXN,5,01/01/2024 10:00,1"  # made up for the test
    places = [str(landing), str(tmp_path / "out"), str(tmp_path / "state")]
    (landing / "a.csv").write_text(f"{header}\n{row}\n")
    query = file_ingest_stream(spark, *places, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        (landing / hidden).write_text(f"{header}\n{row}\n")
        (landing / "b.csv").write_text(f"{header}\n{row}\n")
        with pytest.raises(StreamingQueryException, match=hidden):
            query.processAllAvailable()
    finally:
        query.stop()
    with pytest.raises(ValueError, match=hidden):
        file_ingest_stream(spark, *places, trigger={"availableNow": True})
    (landing / hidden).rename(landing / "e.csv")
    file_ingest_stream(spark, *places, trigger={"availableNow": True}).awaitTermination()
    assert sorted(r.file_name for r in read_ingested(spark, places[1]).collect()) == ["a.csv", "b.csv", "e.csv"]


def test_tercile_edges_do_not_see_rounding_noise(spark):
    df = spark.createDataFrame([(0.1 + 0.2,), (0.3,), (1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    classes = {row.v: row.c for row in tercile_classes(df, "v", "c", ("a", "b", "c")).collect()}
    assert classes[0.1 + 0.2] == classes[0.3]


def test_equal_revenue_ties_in_any_row_order(spark, tmp_path):
    amounts = ["0.1", "0.2", "0.3", "1e15"]
    rows = [
        {"Zona": f"Zona {zone}", "IdEmpresa": f"EMP-{zone}", "Importe": amounts[(i * (1 + 2 * (zone % 2)) + zone) % 4],
         "FechaCierre": f"01/02/{year} 10:00"}
        for year in (2023, 2024) for i in range(4) for zone in range(8)
    ]
    root = save(spark, tmp_path, rows)
    assert questions.best_zone_in_year(spark, root).first().Zona == "Zona 0"
    assert questions.top_client_in_weakest_zone(spark, root).first().Zona == "Zona 0"
    growing = questions.fastest_growing_companies(spark, root).orderBy("posicion").collect()
    assert [row.IdEmpresa for row in growing] == [f"EMP-{zone}" for zone in range(8)]


def test_follow_up_lists_take_any_amount(spark, tmp_path):
    rows = [{"IdEmpresa": "EMP-1", "IdPropietario": "PRO-1", "Importe": amount, "FechaCierre": f"01/02/{year} 10:00", "Zona": zone}
            for year, amount, zone in ((2022, "1e40", "A"), (2023, "0.1", "A"), (2023, "0.2", "B"), (2023, "-0.3", "C"), (2024, "5", "A"))]
    root = save(spark, tmp_path, rows)
    assert [row.Importe_2022 for row in follow_up.company_reactivation(spark, root).collect()] == [1e40]
    assert [row.racha for row in follow_up.owner_quarter_streaks(spark, root).collect()] == [1]


def test_scale_words_count_after_the_point(spark):
    phrases = {"two point five million": 2000000.5, "two point five": 2.5, "one hundred point twenty five": 120.5, "point five point": None}
    rows = spark.createDataFrame([(phrase,) for phrase in phrases], "text string")
    assert [row[0] for row in rows.select(words_to_number("text")).collect()] == list(phrases.values())
