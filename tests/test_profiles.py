"""Stored file profiles against counts over the rows themselves."""

from statistics import median_low

from pyspark.sql import functions as F

from embudo.config import REQUIRED_COLUMNS
from embudo.functions import amount_value
from embudo.plans.profiles import add_profiles, history, span_profile
from embudo.sources.export_files import parse_lines
from embudo.sources.tables import read_export_lines


def check(row, rows):
    values = [r[row.columna] for r in rows]
    known = [v for v in values if v is not None]
    assert (row.filas, row.nulos) == (len(rows), len(values) - len(known))
    assert abs(row.distintos - len(set(known))) <= 0.05 * len(set(known))
    if row.columna == "Importe" and rows:
        amounts = [r.amount for r in rows]
        assert row.mediana in amounts and median_low(amounts) is not None
        assert sum(a < row.mediana for a in amounts) <= 0.51 * len(rows)
        assert sum(a <= row.mediana for a in amounts) >= 0.49 * len(rows)
    else:
        assert row.mediana is None


def test_profiles_of_any_span_without_the_rows(spark, medium, tmp_path):
    lines = read_export_lines(spark, medium)
    header = lines.where("line_no = 1").limit(1).withColumn("file_name", F.lit("empty.csv"))
    lines = lines.unionByName(header)
    files = sorted(row.file_name for row in lines.select("file_name").distinct().collect())
    store = str(tmp_path / "profiles")
    half = files[len(files) // 2]
    add_profiles(lines.where(F.col("file_name") >= half), store)  # later files arrive first
    add_profiles(lines.where(F.col("file_name") < half), store)

    rows = {}
    for row in parse_lines(lines).withColumn("amount", amount_value("Importe")).collect():
        rows.setdefault(row.file_name, []).append(row)
    profiles = spark.read.parquet(store)
    found = history(profiles).collect()
    assert len(found) == 2 * len(files) * len(REQUIRED_COLUMNS)
    for row in found:
        span = [row.file_name] if row.tramo == "archivo" else [name for name in files if name <= row.file_name]
        check(row, [r for name in span for r in rows.get(name, [])])
    for row in span_profile(profiles, files[1], files[-2]).collect():
        check(row, [r for name in files[1:-1] for r in rows.get(name, [])])
