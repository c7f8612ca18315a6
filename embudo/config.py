"""Business parameters of the opportunity jobs.

Column names and labels stay in Spanish: they are the published data contract
that downstream reports and dashboards read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Text values that mean "no value" in a CRM export, compared exactly (case and
# spaces count). These are the spreadsheet/CSV null markers the exports use.
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The eight columns every export must carry.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "IdOportunidad", "IdEmpresa", "IdPropietario", "Zona",
    "TipoDivisaAjuste", "Importe", "FechaCierre", "Participantes",
)

# Column order of the published detail table.
DETAIL_COLUMNS: tuple[str, ...] = (
    "IdOportunidad", "FolioOportunidad",
    "IdEmpresa", "FolioEmpresa",
    "IdPropietario", "FolioPropietario",
    "Zona", "ClasificacionZona", "TipoDivisaAjuste",
    "Importe", "Importe_MXN", "Importe_USD", "Importe_EUR", "RangoImporte",
    "FechaCierre", "AnoCierre", "MesCierre", "TrimestreCierre", "Participantes",
)

SEQ = "_seq"


@dataclass(frozen=True)
class Settings:
    """Defaults of the opportunity jobs; every job takes an optional Settings."""

    # Zone given to rows whose zone was never entered.
    default_zone: str = "Zona 6"
    # Fixed divisors from MXN to the two report currencies (not the rate table).
    usd_divisor: float = 20.0
    eur_divisor: float = 22.0
    # Amount bands on MXN: closed on the right, the lowest edge included.
    band_edges: tuple[float, ...] = (0.0, 217000.0, 537000.0, 34000000.0)
    band_labels: tuple[str, ...] = ("Bajo", "Medio", "Alto")
    # How many zones by revenue are 'Importante'; the rest are 'Otras'.
    top_zones: int = 3
    zone_labels: tuple[str, str] = ("Importante", "Otras")
    # Owner tercile labels, lowest first.
    tier_labels: tuple[str, str, str] = ("Bajo", "Medio", "Top")
    # Years compared by the growth tables.
    base_year: int = 2023
    target_year: int = 2024
    # Folio prefixes per id column.
    folio_kinds: tuple[tuple[str, str, str], ...] = field(
        default=(
            ("Oportunidad", "IdOportunidad", "FolioOportunidad"),
            ("Empresa", "IdEmpresa", "FolioEmpresa"),
            ("Propietario", "IdPropietario", "FolioPropietario"),
        )
    )


DEFAULT = Settings()
