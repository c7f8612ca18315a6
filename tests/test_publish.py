"""The batch job's outputs: complete, replaced by a rerun, absent after a failure.
All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from embudo.config import DETAIL_COLUMNS
from embudo.plans import approx, publish
from embudo.plans.detail import detail_rows
from embudo.sources.export_files import parse_lines
from embudo.sources.tables import read_opportunities, read_rates

OUTPUTS = {"Datos", "Datos_csv", "Crecimiento_Empresas", "Crecimiento_Propietarios", "Crecimiento_Zonas"}


def visible(folder):
    return {path.name for path in folder.iterdir() if path.name[0] not in "._"} if folder.exists() else set()


def test_batch_job_publishes_all_outputs_or_none(spark, small, tmp_path, monkeypatch):
    raw, rates = read_opportunities(spark, small), read_rates(spark, small)
    out = tmp_path / "out"

    def broken(df, path):
        raise OSError("disk full")

    with monkeypatch.context() as patched:
        patched.setattr(publish, "write_csv", broken)
        with pytest.raises(OSError, match="disk full"):
            publish.run_etl(raw, rates, str(out))
    assert not out.exists() or list(out.iterdir()) == []

    for _ in range(2):
        result = publish.run_etl(raw, rates, str(out))
        assert visible(out) == OUTPUTS == set(result.outputs)
    written = spark.read.parquet(result.outputs["Datos"])
    assert written.columns == list(DETAIL_COLUMNS)
    expected = detail_rows(spark, small).drop("_seq")
    assert written.count() == expected.count()
    assert written.exceptAll(expected).isEmpty()
    assert result.company_density.count() == expected.select("FolioEmpresa").distinct().count()


def test_formatted_detail_shows_the_detail_as_text(spark, small):
    plain = {row._seq: row for row in detail_rows(spark, small).collect()}
    shown = publish.formatted_detail(spark, small).collect()
    assert len(shown) == len(plain)
    for row in shown:
        source = plain[row._seq]
        assert row.FechaCierre == (source.FechaCierre and source.FechaCierre.isoformat())
        assert row.AnoCierre == (None if source.AnoCierre is None else str(source.AnoCierre))
        assert abs(float(row.Importe_MXN.replace(",", "")) - source.Importe_MXN) <= 0.00501
        assert row.Zona == source.Zona


def test_sketches_stay_within_their_error(spark, small):
    detail = detail_rows(spark, small).toPandas()
    for row in approx.approx_distinct_companies_by_zone(spark, small).collect():
        own = detail[detail.Zona == row.Zona]
        assert row.filas == len(own)
        assert abs(row.companias_aprox - own.IdEmpresa.nunique()) <= 0.05 * own.IdEmpresa.nunique() + 1
    for row in approx.approx_amount_percentiles_by_zone(spark, small).collect():
        own = detail[detail.Zona == row.Zona].Importe_MXN
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (own < value).mean() - 0.001 <= share <= (own <= value).mean() + 0.001
    totals = detail.groupby("FolioPropietario").Importe_MXN.sum()
    found = sorted(approx.approx_owner_terciles(spark, small).collect(), key=lambda row: row.IngresoTotal)
    assert len(found) == len(totals)
    order = ["Bajo", "Medio", "Top"]
    ranks = [order.index(row.Clasificacion) for row in found]
    assert ranks == sorted(ranks)
    assert all(abs(ranks.count(rank) - len(found) / 3) <= 2 for rank in range(3))


def test_header_names_may_be_quoted(spark):
    lines = spark.createDataFrame(
        [("a.csv", 1, '﻿"Zona","Nota, interna",Importe\r'), ("a.csv", 2, 'Norte,"x, y",5\r')],
        "file_name string, line_no int, line string",
    )
    found = parse_lines(lines, required=("Importe", "Zona"), extras=("Nota, interna",))
    assert [tuple(row) for row in found.select(F.col("Importe"), "Zona", "`Nota, interna`").collect()] == [("5", "Norte", "x, y")]


def test_a_failed_move_puts_earlier_outputs_back(spark, tmp_path):
    put = lambda value: spark.range(value, value + 1).write.parquet
    publish.publish(spark, {"a": put(1), "b": put(1)}, str(tmp_path))
    blocked = {"a": put(2), "b": put(2), "c/d": put(2)}
    (tmp_path / "c").write_text("a file where the last output needs a folder")
    with pytest.raises(Exception):
        publish.publish(spark, blocked, str(tmp_path))
    assert [spark.read.parquet(f"{tmp_path}/{name}").first().id for name in "ab"] == [1, 1]
    assert not [path for path in tmp_path.iterdir() if path.name.startswith("_attempt")]


def test_csv_files_stay_small(spark, tmp_path):
    rows = spark.range(10).selectExpr("cast(id as string) AS texto").coalesce(1)
    publish.write_csv(rows, str(tmp_path / "csv"), file_rows=4)
    assert len(list((tmp_path / "csv").glob("part-*.csv"))) == 3
    assert sorted(publish.read_csv(spark, str(tmp_path / "csv"), rows.schema).collect()) == sorted(rows.collect())
