"""Plain-Python versions of the cleaning and labelling rules, row by row,
written from the rules themselves and used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import math
import re

import pandas as pd

TOKENS = {
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
}
# Characters with the Unicode White_Space property.
SPACE = "".join(chr(c) for c in [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
UNITS = {w: i for i, w in enumerate(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen "
    "fifteen sixteen seventeen eighteen nineteen".split())}
UNITS.update({w: 10 * (i + 2) for i, w in enumerate("twenty thirty forty fifty sixty seventy eighty ninety".split())})
SCALES = {"thousand": 1000, "million": 10**6, "billion": 10**9}
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[" + re.escape(SPACE) + r"]+([0-9]{1,2}):([0-9]{1,2})")
RATES = {"MXN": 1.0, "USD": 20.0, "EUR": 22.0, "GBP": 25.0}


def token(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return None if v in TOKENS else v


def words_value(text):
    if text is None:
        return None
    words = [w for w in re.split("[" + re.escape(SPACE) + "]+", text.lower().replace("-", " ")) if w]
    known = [w for w in words if w in UNITS or w in SCALES or w in ("hundred", "point")]
    if not known:
        return None
    for once in ("thousand", "million", "billion", "point"):
        if known.count(once) > 1:
            return None
    total = cur = 0
    digits = ""
    after = False
    for w in known:
        if after and w in UNITS and UNITS[w] < 10:
            digits += str(UNITS[w])
        elif w == "point":
            after = True
        elif w in UNITS:
            cur += UNITS[w]
        elif w == "hundred":
            cur = (cur or 1) * 100
        else:
            total += (cur or 1) * SCALES[w]
            cur = 0
    whole = total + cur
    return float(f"{whole}.{digits}") if digits else float(whole)


def number(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    return float(text)


def amount(text):
    t = token(text)
    w = words_value(t)
    if w is not None:
        return w
    n = number(t)
    return n if n is not None else 0.0


def close_date(text):
    t = token(text)
    if t is None:
        return None
    m = DATE.fullmatch(t)
    if not m:
        return None
    d, mo, y, h, mi = (int(g) for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi).date()
    except ValueError:
        return None


def zone(text):
    t = token(text)
    return ("Zona 6" if t is None else t).strip(SPACE)


def participants(text):
    n = number(token(text))
    return 0.0 if n is None else n


def clean(raw: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({"_seq": raw["_seq"]})
    for c in raw.columns:
        if c == "_seq":
            continue
        out[c] = [token(v) for v in raw[c]]
    out["Importe"] = [amount(v) for v in raw["Importe"]]
    out["FechaCierre"] = [close_date(v) for v in raw["FechaCierre"]]
    out["Zona"] = [zone(v) for v in raw["Zona"]]
    out["Participantes"] = [participants(v) for v in raw["Participantes"]]
    content = [c for c in out.columns if c != "_seq"]
    key = out[content].astype(object).where(out[content].notna(), "\0null")
    first = out.assign(_k=list(map(tuple, key.values))).groupby("_k", sort=False)["_seq"].transform("min")
    return out[out["_seq"] == first].sort_values("_seq").reset_index(drop=True)


def folios(cleaned: pd.DataFrame) -> dict[str, dict]:
    out = {}
    ordered = cleaned.sort_values("_seq")
    for kind, col in (("Oportunidad", "IdOportunidad"), ("Empresa", "IdEmpresa"), ("Propietario", "IdPropietario")):
        seen = {}
        for v in ordered[col]:
            k = None if v is None or (isinstance(v, float) and math.isnan(v)) else v
            if k not in seen:
                seen[k] = f"{kind} {len(seen) + 1}"
        out[col] = seen
    return out


def band(v):
    if 0 <= v <= 217000:
        return "Bajo"
    if 217000 < v <= 537000:
        return "Medio"
    if 537000 < v <= 34000000:
        return "Alto"
    return None


def detail(raw: pd.DataFrame) -> pd.DataFrame:
    d = clean(raw)
    d["TipoDivisaAjuste"] = [c.upper() for c in d["TipoDivisaAjuste"]]
    d["Importe_MXN"] = [a * RATES[c] for a, c in zip(d["Importe"], d["TipoDivisaAjuste"])]
    d["Importe_USD"] = d["Importe_MXN"] / 20
    d["Importe_EUR"] = d["Importe_MXN"] / 22
    maps = folios(d)
    for col, fcol in (("IdOportunidad", "FolioOportunidad"), ("IdEmpresa", "FolioEmpresa"),
                      ("IdPropietario", "FolioPropietario")):
        d[fcol] = [maps[col][None if v is None or (isinstance(v, float) and math.isnan(v)) else v] for v in d[col]]
    d["RangoImporte"] = [band(v) for v in d["Importe_MXN"]]
    totals = d.groupby("Zona")["Importe_MXN"].sum().reset_index()
    top = set(totals.sort_values(["Importe_MXN", "Zona"], ascending=[False, True]).head(3)["Zona"])
    d["ClasificacionZona"] = ["Importante" if z in top else "Otras" for z in d["Zona"]]
    d["AnoCierre"] = [None if f is None else f.year for f in d["FechaCierre"]]
    d["MesCierre"] = [None if f is None else f.month for f in d["FechaCierre"]]
    d["TrimestreCierre"] = [None if f is None else (f.month - 1) // 3 + 1 for f in d["FechaCierre"]]
    return d


def growth(base: float, target: float) -> float:
    if base != 0:
        return (target - base) / base * 100
    if target > 0:
        return math.inf
    if target < 0:
        return -math.inf
    return math.nan
