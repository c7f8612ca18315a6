"""Cleaning stage of the opportunity export, and its audits.

Row-level repairs are plain column expressions; the only shuffle is the
whole-row deduplication that keeps the earliest row in export order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from embudo.config import DEFAULT, NULL_TOKENS, SEQ, Settings
from embudo.functions import (
    amount_value,
    count_value,
    has_number_words,
    null_if_token,
    parse_close_date,
    parse_number,
    strip_unicode_space,
    words_to_number,
)
from embudo.operators.dedup import dropped_rows, keep_first
from embudo.sources.tables import read_opportunities

# Raw columns whose null markers are audited.
AUDITED_COLUMNS: tuple[str, ...] = (
    "IdOportunidad", "IdEmpresa", "IdPropietario", "Zona", "TipoDivisaAjuste",
    "Importe", "FechaCierre", "Participantes", "Descripcion",
)


def _text_columns(df: DataFrame, order_col: str) -> list[str]:
    return [f.name for f in df.schema.fields if f.name != order_col and isinstance(f.dataType, StringType)]


def apply_null_tokens(raw: DataFrame, order_col: str = SEQ) -> DataFrame:
    """Every text column with its null markers turned into real nulls."""
    text = set(_text_columns(raw, order_col))
    return raw.select(*[null_if_token(c).alias(c) if c in text else F.col(c) for c in raw.columns])


def repair_rows(raw: DataFrame, settings: Settings = DEFAULT, order_col: str = SEQ) -> DataFrame:
    """Row-level cleaning: null markers, amounts (number words, then numbers,
    else 0), close dates, zones (fill, then trim) and participants."""
    df = apply_null_tokens(raw, order_col)
    return df.withColumns({
        "Importe": amount_value("Importe"),
        "FechaCierre": parse_close_date("FechaCierre"),
        "Zona": strip_unicode_space(F.coalesce(F.col("Zona"), F.lit(settings.default_zone))),
        "Participantes": count_value("Participantes"),
    })


def clean(raw: DataFrame, settings: Settings = DEFAULT, order_col: str = SEQ) -> DataFrame:
    """Repaired rows without whole-row repeats; of equal rows (every column
    but `order_col`, nulls equal) the earliest in export order stays."""
    return keep_first(repair_rows(raw, settings, order_col), order_col)


def worded_amounts(raw: DataFrame) -> DataFrame:
    """Rows whose amount is written as an English number phrase, with its value
    (null when the phrase repeats a scale word or 'point')."""
    return raw.where(has_number_words("Importe")).select(
        SEQ, "Importe", words_to_number("Importe").alias("Importe_num")
    )


def duplicates(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each export row dropped as a repeat, with `kept_seq` of the row kept."""
    return dropped_rows(repair_rows(raw, settings), SEQ)


def profile(df: DataFrame) -> DataFrame:
    """Per column, in order: name, position, type, rows, non-null and null
    counts, from one aggregate over the table. NaN counts as a value."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_embudo_rows"),
        *[F.count(F.col(f.name)).alias(f"_embudo_c{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("columna"),
            F.lit(i + 1).alias("posicion"),
            F.lit(f.dataType.simpleString()).alias("tipo"),
            F.col("_embudo_rows").alias("filas"),
            F.col(f"_embudo_c{i}").alias("no_nulos"),
            (F.col("_embudo_rows") - F.col(f"_embudo_c{i}")).alias("nulos"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(entries))


def quality_counts(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """How many export rows (before deduplication) each cleaning rule touched."""
    t = apply_null_tokens(raw)
    imp, fecha, zona, part, code = (F.col(c) for c in ("Importe", "FechaCierre", "Zona", "Participantes",
                                                       "TipoDivisaAjuste"))
    worded = words_to_number(imp)
    rules = {
        "importe_nulo": imp.isNull(),
        "importe_palabras": worded.isNotNull(),
        "importe_invalido": imp.isNotNull() & worded.isNull() & parse_number(imp).isNull(),
        "fecha_nula": fecha.isNull(),
        "fecha_invalida": fecha.isNotNull() & parse_close_date(fecha).isNull(),
        "zona_nula": zona.isNull(),
        "zona_recortada": zona.isNotNull() & (strip_unicode_space(zona) != zona),
        "participantes_cero": parse_number(part).isNull(),
        "divisa_minusculas": code.isNotNull() & (F.upper(code) != code),
    }
    per_rule = t.agg(*[F.count(F.when(cond, True)).alias(name) for name, cond in rules.items()])
    rows = per_rule.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("regla"), F.col(name).alias("filas")) for name in rules
    ])))
    repaired = repair_rows(raw, settings)
    data_cols = [c for c in repaired.columns if c != SEQ]
    dropped = (
        repaired.groupBy(*data_cols).agg(F.count(F.lit(1)).alias("_embudo_n"))
        .agg(F.coalesce(F.sum(F.col("_embudo_n") - 1), F.lit(0)).alias("filas"))
        .select(F.lit("fila_duplicada").alias("regla"), F.col("filas").cast("bigint"))
    )
    return rows.unionByName(dropped)


def token_counts(raw: DataFrame, columns: tuple[str, ...] = AUDITED_COLUMNS) -> DataFrame:
    """Per raw column, how often each null marker (and a real null) occurs.
    One pass of conditional counts; only (column, marker) pairs that occur."""
    present = [c for c in columns if c in raw.columns]
    cells = []
    for c in present:
        cells.append((c, None, F.col(c).isNull()))
        cells.extend((c, tok, F.col(c) == F.lit(tok)) for tok in NULL_TOKENS)
    counts = raw.agg(*[F.count(F.when(cond, True)).alias(f"_embudo_{i}") for i, (_, _, cond) in enumerate(cells)])
    entries = F.array(*[
        F.struct(F.lit(c).alias("columna"), F.lit(tok).cast("string").alias("token"),
                 F.col(f"_embudo_{i}").alias("filas"))
        for i, (c, tok, _) in enumerate(cells)
    ])
    return counts.select(F.inline(entries)).where(F.col("filas") > 0)


# Queries over a folder of tables -------------------------------------------


def clean_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned, deduplicated opportunity rows."""
    return clean(read_opportunities(spark, root))


def repair_worded_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Amounts written as English number phrases and their numeric value."""
    return worded_amounts(read_opportunities(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Export rows dropped as repeats, each with the export row kept instead."""
    return duplicates(read_opportunities(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row, non-null and null counts per column of the cleaned table."""
    return profile(clean_opportunities(spark, root))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows touched by each cleaning rule, for monitoring export health."""
    return quality_counts(read_opportunities(spark, root))


def null_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each null marker per raw column."""
    return token_counts(read_opportunities(spark, root))


# DuckDB SQL stating the cleaning rules, used to check the Spark job. It reads
# the view opportunity_export and defines the CTEs tok (null markers applied),
# repaired (row repairs) and cleaned (deduplicated).
_WS = "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_DATA = ("IdOportunidad", "IdEmpresa", "IdPropietario", "Zona", "TipoDivisaAjuste", "Importe", "FechaCierre",
         "Participantes", "Descripcion")
_UNIT_CASE = " ".join(f"WHEN '{w}' THEN {v}" for w, v in {
    "zero": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6, "seven": 7, "eight": 8, "nine": 9,
    "ten": 10, "eleven": 11, "twelve": 12, "thirteen": 13, "fourteen": 14, "fifteen": 15, "sixteen": 16,
    "seventeen": 17, "eighteen": 18, "nineteen": 19, "twenty": 20, "thirty": 30, "forty": 40, "fifty": 50,
    "sixty": 60, "seventy": 70, "eighty": 80, "ninety": 90}.items())
NUMBER_SQL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"

CLEANED_CTES_SQL = f"""
WITH tok AS (
  SELECT _seq, {", ".join(f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}" for c in _DATA)}
  FROM opportunity_export
), words AS (
  SELECT _seq, list_filter(regexp_split_to_array(lower(replace(Importe, '-', ' ')), '{_WS}+'),
           lambda w: (CASE w {_UNIT_CASE} END) IS NOT NULL
                     OR w IN ('hundred', 'thousand', 'million', 'billion', 'point')) AS ws
  FROM tok
), folded AS (
  SELECT _seq, CASE
    WHEN ws IS NULL OR len(ws) = 0 THEN NULL
    WHEN len(list_filter(ws, lambda w: w = 'thousand')) > 1 OR len(list_filter(ws, lambda w: w = 'million')) > 1
      OR len(list_filter(ws, lambda w: w = 'billion')) > 1 OR len(list_filter(ws, lambda w: w = 'point')) > 1 THEN NULL
    ELSE list_reduce(ws, lambda a, w: CASE
      WHEN a.p AND (CASE w {_UNIT_CASE} END) < 10
        THEN {{'t': a.t, 'c': a.c, 'p': true, 'd': a.d || (CASE w {_UNIT_CASE} END)::VARCHAR}}
      WHEN w = 'point' THEN {{'t': a.t, 'c': a.c, 'p': true, 'd': a.d}}
      WHEN w = 'hundred' THEN {{'t': a.t, 'c': (CASE WHEN a.c = 0 THEN 1 ELSE a.c END) * 100, 'p': a.p, 'd': a.d}}
      WHEN w IN ('thousand', 'million', 'billion') THEN {{
        't': a.t + (CASE WHEN a.c = 0 THEN 1 ELSE a.c END)
                   * (CASE w WHEN 'thousand' THEN 1000 WHEN 'million' THEN 1000000 ELSE 1000000000 END),
        'c': 0::HUGEINT, 'p': a.p, 'd': a.d}}
      ELSE {{'t': a.t, 'c': a.c + (CASE w {_UNIT_CASE} END), 'p': a.p, 'd': a.d}}
    END, {{'t': 0::HUGEINT, 'c': 0::HUGEINT, 'p': false, 'd': ''}}) END AS st
  FROM words
), repaired AS (
  SELECT tok._seq, IdOportunidad, IdEmpresa, IdPropietario,
    regexp_replace(coalesce(Zona, 'Zona 6'), '^{_WS}+|{_WS}+$', '', 'g') AS Zona,
    TipoDivisaAjuste,
    coalesce(CASE WHEN st IS NULL THEN NULL WHEN st.d = '' THEN (st.t + st.c)::DOUBLE
                  ELSE ((st.t + st.c)::VARCHAR || '.' || st.d)::DOUBLE END,
             CASE WHEN regexp_full_match(Importe, '{NUMBER_SQL}') THEN TRY_CAST(Importe AS DOUBLE) END,
             0.0) AS Importe,
    CASE WHEN regexp_full_match(FechaCierre, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}{_WS}+[0-9]{{1,2}}:[0-9]{{1,2}}$')
         THEN CAST(try_strptime(regexp_replace(FechaCierre, '{_WS}+', ' ', 'g'), '%d/%m/%Y %H:%M') AS DATE) END
      AS FechaCierre,
    coalesce(CASE WHEN regexp_full_match(Participantes, '{NUMBER_SQL}') THEN TRY_CAST(Participantes AS DOUBLE) END,
             0.0) AS Participantes,
    Descripcion
  FROM tok JOIN folded ON tok._seq = folded._seq
), cleaned AS (
  SELECT min(_seq) AS _seq, IdOportunidad, IdEmpresa, IdPropietario, Zona, TipoDivisaAjuste,
         Importe, CASE WHEN FechaCierre >= DATE '0001-01-01' THEN FechaCierre END AS FechaCierre,
         Participantes, Descripcion
  FROM repaired
  GROUP BY ALL
)"""

CLEAN_OPPORTUNITIES_SQL = CLEANED_CTES_SQL + """
SELECT _seq, IdOportunidad, IdEmpresa, IdPropietario, Zona, TipoDivisaAjuste, Importe, FechaCierre,
       Participantes, Descripcion
FROM cleaned"""

DUPLICATE_ROWS_SQL = CLEANED_CTES_SQL + """
SELECT r._seq, c._seq AS kept_seq
FROM repaired r JOIN cleaned c
  ON r.IdOportunidad IS NOT DISTINCT FROM c.IdOportunidad AND r.IdEmpresa IS NOT DISTINCT FROM c.IdEmpresa
 AND r.IdPropietario IS NOT DISTINCT FROM c.IdPropietario AND r.Zona IS NOT DISTINCT FROM c.Zona
 AND r.TipoDivisaAjuste IS NOT DISTINCT FROM c.TipoDivisaAjuste AND r.Importe IS NOT DISTINCT FROM c.Importe
 AND (CASE WHEN r.FechaCierre >= DATE '0001-01-01' THEN r.FechaCierre END) IS NOT DISTINCT FROM c.FechaCierre
 AND r.Participantes IS NOT DISTINCT FROM c.Participantes AND r.Descripcion IS NOT DISTINCT FROM c.Descripcion
WHERE r._seq > c._seq"""

REPAIR_WORDED_AMOUNTS_SQL = CLEANED_CTES_SQL + """
SELECT o._seq, o.Importe,
       CASE WHEN st IS NULL THEN NULL WHEN st.d = '' THEN (st.t + st.c)::DOUBLE
            ELSE ((st.t + st.c)::VARCHAR || '.' || st.d)::DOUBLE END AS Importe_num
FROM opportunity_export o JOIN words w ON o._seq = w._seq JOIN folded f ON o._seq = f._seq
WHERE len(w.ws) > 0"""

COLUMN_PROFILE_SQL = CLEANED_CTES_SQL + """
SELECT columna, CAST(posicion AS INTEGER) AS posicion, tipo, filas, no_nulos, filas - no_nulos AS nulos FROM (
  SELECT unnest(['_seq', 'IdOportunidad', 'IdEmpresa', 'IdPropietario', 'Zona', 'TipoDivisaAjuste', 'Importe',
                 'FechaCierre', 'Participantes', 'Descripcion']) AS columna,
         unnest(range(1, 11)) AS posicion,
         unnest(['bigint', 'string', 'string', 'string', 'string', 'string', 'double', 'date', 'double', 'string'])
           AS tipo,
         count(*) AS filas,
         unnest([count(_seq), count(IdOportunidad), count(IdEmpresa), count(IdPropietario), count(Zona),
                 count(TipoDivisaAjuste), count(Importe), count(FechaCierre), count(Participantes),
                 count(Descripcion)]) AS no_nulos
  FROM cleaned)"""

DATA_QUALITY_REPORT_SQL = CLEANED_CTES_SQL + f""", flags AS (
  SELECT t.*, f.st,
         regexp_full_match(t.Importe, '{NUMBER_SQL}') AS importe_numero,
         regexp_full_match(t.Participantes, '{NUMBER_SQL}') AS participantes_numero,
         r.FechaCierre AS fecha
  FROM tok t JOIN folded f ON t._seq = f._seq JOIN repaired r ON t._seq = r._seq
), counts AS (
  SELECT count(*) FILTER (WHERE Importe IS NULL) AS importe_nulo,
         count(*) FILTER (WHERE st IS NOT NULL) AS importe_palabras,
         count(*) FILTER (WHERE Importe IS NOT NULL AND st IS NULL AND NOT importe_numero) AS importe_invalido,
         count(*) FILTER (WHERE FechaCierre IS NULL) AS fecha_nula,
         count(*) FILTER (WHERE FechaCierre IS NOT NULL AND (fecha IS NULL OR fecha < DATE '0001-01-01'))
           AS fecha_invalida,
         count(*) FILTER (WHERE Zona IS NULL) AS zona_nula,
         count(*) FILTER (WHERE Zona IS NOT NULL AND regexp_replace(Zona, '^{_WS}+|{_WS}+$', '', 'g') <> Zona)
           AS zona_recortada,
         count(*) FILTER (WHERE Participantes IS NULL OR NOT participantes_numero) AS participantes_cero,
         count(*) FILTER (WHERE TipoDivisaAjuste IS NOT NULL AND upper(TipoDivisaAjuste) <> TipoDivisaAjuste)
           AS divisa_minusculas,
         count(*) - (SELECT count(*) FROM cleaned) AS fila_duplicada
  FROM flags
)
SELECT regla, filas FROM counts UNPIVOT (filas FOR regla IN (importe_nulo, importe_palabras, importe_invalido,
  fecha_nula, fecha_invalida, zona_nula, zona_recortada, participantes_cero, divisa_minusculas, fila_duplicada))"""

NULL_TOKEN_COUNTS_SQL = f"""
WITH cells AS (
  SELECT columna, valor FROM (SELECT {", ".join(_DATA)} FROM opportunity_export)
  UNPIVOT INCLUDE NULLS (valor FOR columna IN ({", ".join(_DATA)}))
)
SELECT columna, valor AS token, count(*) AS filas FROM cells
WHERE valor IS NULL OR valor IN ({_TOKENS_SQL})
GROUP BY columna, valor"""
