import math

import pytest
from pyspark.sql import functions as F

from embudo.functions import (
    amount_value,
    band,
    count_value,
    growth_pct,
    growth_status,
    money_text,
    null_if_token,
    parse_close_date,
    ratio,
    strip_unicode_space,
    words_to_number,
)

import brute


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_number_words(spark):
    cases = {
        "two hundred and forty-one": 241.0,
        "one million two hundred thousand five": 1200005.0,
        "hundred": 100.0,
        "two point five": 2.5,
        "five thousand pesos": 5000.0,
        "TWO MILLION": 2000000.0,
        "Two Hundred Fifty Thousand": 250000.0,
        "eighteen thousand four hundred and twenty": 18420.0,
        "point five": 0.5,
        "thousand thousand": None,
        "two point five point": None,
        "one million two million": None,
        "mil": None,
        "cien mil": None,
        "and": None,
        "": None,
        None: None,
    }
    rows = one_column(spark, list(cases)).select("v", words_to_number("v").alias("w")).collect()
    got = {r.v: r.w for r in rows}
    assert got == cases
    for text in cases:
        assert brute.words_value(text) == cases[text]


def test_amounts_and_counts(spark):
    amounts = ["mil", "1,250.00", "$5", "12d", None, "1e3", "-5.5", "7.4e3", "+3", ".5", "5.", "NaN", "Infinity",
               "five thousand", "1 000"]
    rows = one_column(spark, amounts).select("v", amount_value("v").alias("a")).collect()
    for r in rows:
        assert r.a == brute.amount(r.v), r.v
    counts = ["Sin datos", "dos", "3 personas", "2.0", "14", None, "-1", "varios"]
    rows = one_column(spark, counts).select("v", count_value("v").alias("c")).collect()
    assert {r.v: r.c for r in rows} == {v: brute.participants(v) for v in counts}


def test_close_dates(spark):
    texts = ["31/02/2024 10:00", "5/3/2024 9:05", "05/03/2024  09:05", "05/03/2024\t09:05", "05/03/2024\u00a009:05",
             "29/02/2024 23:59", "13/13/2024 10:00", "1/1/0000 1:1", "05/03/2024", "05/03/2024 09:05:01",
             "05/03/24 09:05", "2024-03-05 09:05", "05/03/2024 24:00", "05/03/2024 23:60", "005/03/2024 1:1",
             " 5/3/2024 9:05", "5/3/2024 9:05 ", "29/02/2023 10:00", "0/3/2024 9:05", None]
    rows = one_column(spark, texts).select("v", parse_close_date("v").alias("d")).collect()
    for r in rows:
        assert r.d == brute.close_date(r.v), r.v


def test_null_tokens_and_zone_trim(spark):
    values = ["NA", " NA", "N/A", "null", "Null", "", "nan", "-nan", "#N/A N/A", "x"]
    rows = one_column(spark, values).select("v", null_if_token("v").alias("t")).collect()
    assert {r.v: r.t for r in rows} == {v: brute.token(v) for v in values}
    zones = ["  Zona 2\t", "\u00a0zona 3\u3000", "   ", "Zona  1", "\u2003"]
    rows = one_column(spark, zones).select("v", strip_unicode_space("v").alias("z")).collect()
    assert {r.v: r.z for r in rows} == {z: brute.zone(z) for z in zones}


def test_band_edges(spark):
    values = [-0.01, 0.0, 217000.0, 217000.01, 537000.0, 537000.01, 34000000.0, 34000000.01]
    expected = [None, "Bajo", "Bajo", "Medio", "Medio", "Alto", "Alto", None]
    edges, labels = (0.0, 217000.0, 537000.0, 34000000.0), ("Bajo", "Medio", "Alto")
    rows = one_column(spark, values, "double").select(band("v", edges, labels).alias("b")).collect()
    assert [r.b for r in rows] == expected
    with pytest.raises(ValueError):
        band("v", edges, labels[:2])


def test_growth_and_ratio(spark):
    pairs = [(0.0, 5.0), (0.0, -5.0), (0.0, 0.0), (5.0, 0.0), (-5.0, 5.0), (200.0, 300.0)]
    df = spark.createDataFrame(pairs, "b double, t double")
    rows = df.select(growth_pct("b", "t").alias("g"), growth_status(growth_pct("b", "t")).alias("s"),
                     ratio("t", "b").alias("r")).collect()
    got = [r.g for r in rows]
    assert got[0] == math.inf and got[1] == -math.inf and math.isnan(got[2])
    assert got[3:] == [-100.0, -200.0, 50.0]
    assert [r.s for r in rows] == ["mas_infinito", "menos_infinito", "indefinido", "finito", "finito", "finito"]
    assert rows[0].r == math.inf and rows[3].r == 0.0


def test_money_text(spark):
    values = [1234567.8, -1000.0, -0.004, 0.0, 0.125, 2.5, 1e-9, None]
    rows = one_column(spark, values, "double").select(money_text(F.col("v")).alias("m")).collect()
    assert [r.m for r in rows] == ["1,234,567.80", "-1,000.00", "0.00", "0.00", "0.13", "2.50", "0.00", None]
