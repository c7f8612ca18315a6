"""Parsing CSV export files by their headers."""

import pytest

from embudo.sources.export_files import file_summary, parse_lines, read_file_lines

REQUIRED = ["IdOportunidad", "IdEmpresa", "IdPropietario", "Zona", "TipoDivisaAjuste", "Importe", "FechaCierre",
            "Participantes"]

# Invented export files: a byte-order mark, CRLF endings, quoted fields,
# reordered columns, extras and blank lines.
FILE_A = [
    "\ufeffIdOportunidad,IdEmpresa,IdPropietario,Zona,TipoDivisaAjuste,Importe,FechaCierre,Participantes\r",
    'O1,E1,P1," Zona 1, centro ",MXN,"1,250.00",5/3/2024 9:05,2\r',
    'O2,E2,P2,NA,usd,"say ""ten""",,Sin datos\r',
    "",
]
FILE_B = [
    "Zona,Importe,IdOportunidad,Etapa,IdEmpresa,FechaCierre,IdPropietario,Participantes,TipoDivisaAjuste",
    "Zona 2,five thousand,O3,Cerrada,E3,01/01/2024 10:00,P3,1,EUR",
    "",
    "Zona 3,,O4,,E4,,P4,,GBP",
]


def lines_frame(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_parse_by_header(spark):
    df = parse_lines(lines_frame(spark, {"a.csv": FILE_A, "b.csv": FILE_B}), extras=("Etapa",))
    got = {(r.file_name, r.line_no): r for r in df.collect()}
    assert sorted(got) == [("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("b.csv", 4)]
    a2, a3, b2, b4 = got[("a.csv", 2)], got[("a.csv", 3)], got[("b.csv", 2)], got[("b.csv", 4)]
    assert a2.Zona == " Zona 1, centro " and a2.Importe == "1,250.00" and a2.FechaCierre == "5/3/2024 9:05"
    assert a3.Zona is None and a3.Importe == 'say "ten"' and a3.FechaCierre is None and a3.Etapa is None
    assert a3.Participantes == "Sin datos"
    assert (b2.IdOportunidad, b2.Importe, b2.Etapa, b2.TipoDivisaAjuste) == ("O3", "five thousand", "Cerrada", "EUR")
    assert b4.Importe is None and b4.Etapa is None and b4.Zona == "Zona 3"


def test_missing_required_column_is_named(spark):
    broken = ["IdOportunidad,IdEmpresa,Zona,TipoDivisaAjuste,Importe,FechaCierre,Participantes", "O1,E1,Z,MXN,1,,1"]
    with pytest.raises(ValueError, match="IdPropietario"):
        parse_lines(lines_frame(spark, {"a.csv": FILE_A, "c.csv": broken}))


def test_summary(spark):
    s = {r.file_name: r for r in file_summary(lines_frame(spark, {"a.csv": FILE_A, "b.csv": FILE_B})).collect()}
    a, b = s["a.csv"], s["b.csv"]
    assert (a.lineas, a.filas_datos, a.bom, a.crlf, a.faltantes, a.extras) == (4, 2, True, True, [], [])
    assert a.columnas == REQUIRED
    assert (b.lineas, b.filas_datos, b.bom, b.crlf, b.extras) == (4, 2, False, False, ["Etapa"])


def test_files_read_back_with_line_numbers(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    for name, lines in {"a.csv": FILE_A, "b.csv": FILE_B}.items():
        (folder / name).write_bytes("\n".join(lines).encode("utf-8"))
    (folder / "notes.txt").write_text("not an export\n")
    lines = read_file_lines(spark, str(folder))
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    expect = sorted((n, i + 1, ln.removeprefix("\ufeff")) for n, ls in {"a.csv": FILE_A, "b.csv": FILE_B}.items()
                    for i, ln in enumerate(ls) if not (i == len(ls) - 1 and ln == ""))
    assert [g[:2] for g in got] == [e[:2] for e in expect]
    assert [g[2].removeprefix("\ufeff") for g in got] == [e[2] for e in expect]
    parsed = parse_lines(lines)
    assert parsed.count() == 4
