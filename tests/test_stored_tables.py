"""Tables kept up to date batch by batch, and files whose values span lines.
The rows and files are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from embudo.plans.cleaning import clean_opportunities
from embudo.plans.detail import detail_rows
from embudo.plans.files import ingest, load_records
from embudo.sources.record_files import file_headers
from embudo.sources.tables import read_opportunities, read_rates
from embudo.streaming.current import merge_batch, read_current
from embudo.streaming.incremental import add_batch, batch_ids, new_ids, read_detail
from embudo.streaming.ingest import clean_stream, read_published


def rows_of(df):
    return sorted((tuple(f"{v:.6f}" if isinstance(v, float) else str(v) for v in row) for row in df.collect()))


@pytest.mark.parametrize("ends", [(0.5,), (0.01, 0.02, 0.7)])
def test_detail_does_not_depend_on_batches(spark, small, tmp_path, ends):
    raw, rates, root = read_opportunities(spark, small), read_rates(spark, small), str(tmp_path / "detail")
    bounds = [-1, *raw.approxQuantile("_seq", list(ends), 0.0), 1e18]
    folios = {}
    for number in range(len(bounds) - 1):
        batch = raw.where((F.col("_seq") > bounds[number]) & (F.col("_seq") <= bounds[number + 1]))
        add_batch(batch, number, rates, root)
        add_batch(batch, number, rates, root)  # replayed after a restart
        now = {row._seq: row.FolioEmpresa for row in read_detail(spark, root).collect()}
        assert folios.items() <= now.items()
        folios = now
    expected = detail_rows(spark, small)
    found = read_detail(spark, root)
    assert found.columns == expected.columns and rows_of(found) == rows_of(expected)


def test_a_failed_batch_changes_nothing(spark, small, tmp_path):
    raw, rates, root = read_opportunities(spark, small), read_rates(spark, small), str(tmp_path / "detail")
    first, second = raw.where("_seq % 2 = 0"), raw.where("_seq % 2 = 1")
    add_batch(first, 0, rates, root)
    before = rows_of(read_detail(spark, root))
    for code in ("XXX", None):
        with pytest.raises(ValueError, match="unknown currency"):
            add_batch(second.withColumn("TipoDivisaAjuste", F.lit(code).cast("string")), 1, rates, root)
    assert rows_of(read_detail(spark, root)) == before
    assert [path.name for path in (tmp_path / "detail").iterdir()] == ["batch=0"]


@pytest.mark.parametrize("size", [150, 1000])
def test_current_versions_match_a_plain_loop(spark, small, tmp_path, size):
    raw, root = read_opportunities(spark, small), str(tmp_path / "current")
    places = sorted(row._seq for row in raw.select("_seq").collect())
    for number, start in enumerate(range(0, len(places), size)):
        part = places[start : start + size]
        batch = raw.where(F.col("_seq").between(part[0], part[-1]))
        merge_batch(batch, number, root, buckets=5)
        merge_batch(batch, number, root, buckets=5)
    latest = {}
    for row in raw.select("_seq", "IdOportunidad").orderBy("_seq").collect():
        latest[row.IdOportunidad] = row._seq
    found = read_current(spark, root, buckets=5)
    named = {row.IdOportunidad: row._seq for row in found.where("IdOportunidad IS NOT NULL").collect()}
    cleaned = clean_opportunities(spark, small)
    known = {row.IdOportunidad for row in cleaned.select("IdOportunidad").collect()}
    assert named == {key: place for key, place in latest.items() if key in known and key is not None}
    assert rows_of(found.where("IdOportunidad IS NULL").select(cleaned.columns)) == rows_of(cleaned.where("IdOportunidad IS NULL"))
    with pytest.raises(ValueError, match="buckets-5"):
        read_current(spark, root, buckets=6)


HEADER = "IdOportunidad,IdEmpresa,IdPropietario,Zona,TipoDivisaAjuste,Importe,FechaCierre,Participantes"
ROW = "O1,E1,P1,Zona 1,MXN,5,01/02/2024 10:00,2"


def test_records_over_lines_with_unforeseen_columns(spark, tmp_path):
    files = {
        "a.csv": f'{HEADER},a.b,zona\n{ROW},"one\ntwo, ""three""\r\n",\n{ROW},"one\ntwo, ""three""\r\n",N/A\n',
        "b.csv": f'﻿Nota,{HEADER}\r\n x ,{ROW}\r\n,{ROW}\r\n"one\r\ntwo",{ROW[:-1]}"2"\r\n',
        "c.csv": f"{HEADER}\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    found = load_records(spark, str(tmp_path))
    assert found.columns == [*HEADER.split(","), "Nota", "a.b", "zona"]
    assert {tuple(row)[-4:] for row in found.collect()} == {
        (2.0, None, 'one\ntwo, "three"\r\n', None), (2.0, " x ", None, None), (2.0, None, None, None),
        (2.0, "one\ntwo", None, None),
    }
    (tmp_path / "d.csv").write_text(HEADER.replace("Zona,", "") + "\n")
    with pytest.raises(ValueError, match="Zona"):
        load_records(spark, str(tmp_path))
    (tmp_path / "d.csv").write_text(f"{HEADER},Nota,Nota\n")
    with pytest.raises(ValueError, match="Nota"):
        load_records(spark, str(tmp_path))


def test_headers_are_not_read_from_the_files_again(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER},Nota\n{ROW},x\n")
    (tmp_path / "empty.csv").write_text("")
    headers = file_headers(spark, str(tmp_path))
    assert [(row.file_name, row._embudo_names) for row in headers.collect()] == [("a.csv", [*HEADER.split(","), "Nota"])]
    assert not [name for name in headers.inputFiles() if name.endswith(".csv")]


def test_files_of_one_name_in_two_folders(spark, tmp_path):
    for folder, header in (("x", HEADER), ("y", ",".join(reversed(HEADER.split(","))))):
        (tmp_path / folder).mkdir()
        row = ROW if folder == "x" else ",".join(reversed(ROW.split(",")))
        (tmp_path / folder / "same.csv").write_text(f"{header}\n{row}\n")
    found = ingest(spark, f"{tmp_path}/*").collect()
    assert [tuple(row) for row in found] == [("same.csv", 2, *ROW.split(","))] * 2


def test_a_batch_is_cleaned_once(spark, small, tmp_path):
    raw, rates, root = read_opportunities(spark, small), read_rates(spark, small), str(tmp_path / "detail")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    add_batch(raw.where("_seq % 2 = 0"), 0, rates, root)
    second = raw.where("_seq % 2 = 1")
    add_batch(second.withColumn("Descripcion", counted("Descripcion")), 1, rates, root)
    assert read.value == second.count()


@pytest.mark.parametrize("column", ["TipoDivisaAjuste", "IdEmpresa"])
def test_a_batch_is_read_once(spark, small, tmp_path, column):
    raw, rates, root = read_opportunities(spark, small), read_rates(spark, small), str(tmp_path / "detail")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    add_batch(raw.withColumn(column, counted(column)), 0, rates, root)
    assert read.value == raw.count()


def test_ids_keep_the_numbers_of_earlier_batches(spark):
    schema = "_seq long, IdOportunidad string, IdEmpresa string, IdPropietario string"
    known = spark.createDataFrame([("Empresa", None, 2), ("Empresa", "E1", 1), ("Oportunidad", "E2", 1)], "kind string, id string, number long")
    batch = spark.createDataFrame([(9, "O1", "E3", "P1"), (7, "O1", None, "NULL"), (8, "O2", "E2", None), (6, "O2", "E1", "P1")], schema)
    ids = batch_ids(batch, known)
    companies = {(row.id, row["first"], row.number) for row in ids.where("kind = 'Empresa'").collect()}
    assert companies == {(None, 7, 2), ("E1", 6, 1), ("E2", 8, None), ("E3", 9, None)}
    assert {tuple(row) for row in new_ids(ids, known, [float("-inf"), 7.5, float("inf")]).collect()} == {
        ("Empresa", "E2", 3), ("Empresa", "E3", 4), ("Oportunidad", "O2", 2), ("Oportunidad", "O1", 3),
        ("Propietario", "P1", 1), ("Propietario", None, 2),
    }


def test_a_batch_leaves_stored_versions_where_they_are(spark, small, tmp_path):
    raw, root = read_opportunities(spark, small), str(tmp_path / "current")
    late, early = raw.where("_seq % 5 = 0"), raw.where("_seq % 5 > 0")
    merge_batch(early, 0, root, buckets=3)
    merge_batch(late, 1, root, buckets=3)
    assert spark.read.parquet(f"{root}/buckets-3/batch=1").count() <= late.count()
    merge_batch(raw, 0, str(tmp_path / "whole"), buckets=3)
    assert rows_of(read_current(spark, root, buckets=3)) == rows_of(read_current(spark, str(tmp_path / "whole"), buckets=3))


def test_the_cleaning_stream_keeps_no_rows_in_state(spark, small, tmp_path):
    raw = read_opportunities(spark, small)
    landing, out, progress = (str(tmp_path / name) for name in ("landing", "cleaned", "progress"))
    for part in ("_seq % 2 = 0", "_seq % 2 = 1"):
        raw.where(part).write.mode("append").parquet(landing)
        source = spark.readStream.schema(raw.schema).parquet(landing)
        clean_stream(source, out, progress, trigger={"availableNow": True}).awaitTermination()
    assert not (tmp_path / "progress" / "state").exists()
    found, expected = read_published(spark, out), clean_opportunities(spark, small)
    assert found.columns == expected.columns
    assert rows_of(found.drop("_seq")) == rows_of(expected.drop("_seq"))
