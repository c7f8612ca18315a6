"""Each query against its DuckDB SQL statement over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from embudo.plans import (
    breakdowns, cleaning, cubes, deals, detail, files, follow_up, growth, publish, quarantine, questions, summaries,
)
from embudo.streaming import ingest

PAIRS = {
    "clean_opportunities": (cleaning.clean_opportunities, cleaning.CLEAN_OPPORTUNITIES_SQL),
    "repair_worded_amounts": (cleaning.repair_worded_amounts, cleaning.REPAIR_WORDED_AMOUNTS_SQL),
    "duplicate_rows": (cleaning.duplicate_rows, cleaning.DUPLICATE_ROWS_SQL),
    "column_profile": (cleaning.column_profile, cleaning.COLUMN_PROFILE_SQL),
    "data_quality_report": (cleaning.data_quality_report, cleaning.DATA_QUALITY_REPORT_SQL),
    "null_token_counts": (cleaning.null_token_counts, cleaning.NULL_TOKEN_COUNTS_SQL),
    "entity_folios": (detail.entity_folios, detail.ENTITY_FOLIOS_SQL),
    "top_zones": (detail.top_zones, detail.TOP_ZONES_SQL),
    "currency_code_audit": (detail.currency_code_audit, detail.CURRENCY_CODE_AUDIT_SQL),
    "opportunity_etl": (detail.detail_rows, publish.OPPORTUNITY_ETL_SQL),
    "zone_density": (summaries.zone_density, summaries.ZONE_DENSITY_SQL),
    "company_density": (summaries.company_density, summaries.COMPANY_DENSITY_SQL),
    "owner_tiers": (summaries.owner_tiers, summaries.OWNER_TIERS_SQL),
    "company_growth": (growth.company_growth, growth.COMPANY_GROWTH_SQL),
    "owner_growth": (growth.owner_growth, growth.OWNER_GROWTH_SQL),
    "zone_growth": (growth.zone_growth, growth.ZONE_GROWTH_SQL),
    "growth_status_summary": (growth.growth_status_summary, growth.GROWTH_STATUS_SUMMARY_SQL),
    "best_zone_in_year": (questions.best_zone_in_year, questions.BEST_ZONE_IN_YEAR_SQL),
    "fastest_growing_companies": (questions.fastest_growing_companies, questions.FASTEST_GROWING_COMPANIES_SQL),
    "fastest_growing_owners": (questions.fastest_growing_owners, questions.FASTEST_GROWING_OWNERS_SQL),
    "most_declining_zone": (questions.most_declining_zone, questions.MOST_DECLINING_ZONE_SQL),
    "top_client_in_weakest_zone": (questions.top_client_in_weakest_zone, questions.TOP_CLIENT_IN_WEAKEST_ZONE_SQL),
    "participants_by_zone": (questions.participants_by_zone, questions.PARTICIPANTS_BY_ZONE_SQL),
    "top_revenue_gains_companies": (questions.top_revenue_gains_companies,
                                    questions.TOP_REVENUE_GAINS_COMPANIES_SQL),
    "amount_outliers": (breakdowns.amount_outliers, breakdowns.AMOUNT_OUTLIERS_SQL),
    "company_close_span": (breakdowns.company_close_span, breakdowns.COMPANY_CLOSE_SPAN_SQL),
    "company_revenue_concentration": (breakdowns.company_revenue_concentration,
                                      breakdowns.COMPANY_REVENUE_CONCENTRATION_SQL),
    "zone_year_rollup": (breakdowns.zone_year_rollup, breakdowns.ZONE_YEAR_ROLLUP_SQL),
    "quarter_growth_by_zone": (breakdowns.quarter_growth_by_zone, breakdowns.QUARTER_GROWTH_BY_ZONE_SQL),
    "zone_rank_by_year": (breakdowns.zone_rank_by_year, breakdowns.ZONE_RANK_BY_YEAR_SQL),
    "zone_quarter_revenue": (breakdowns.zone_quarter_revenue, breakdowns.ZONE_QUARTER_REVENUE_SQL),
    "zone_month_running_total": (breakdowns.zone_month_running_total, breakdowns.ZONE_MONTH_RUNNING_TOTAL_SQL),
    "band_mix_by_zone": (breakdowns.band_mix_by_zone, breakdowns.BAND_MIX_BY_ZONE_SQL),
    "currency_mix_by_year": (breakdowns.currency_mix_by_year, breakdowns.CURRENCY_MIX_BY_YEAR_SQL),
    "owner_tiers_by_year": (breakdowns.owner_tiers_by_year, breakdowns.OWNER_TIERS_BY_YEAR_SQL),
    "zone_density_by_year": (breakdowns.zone_density_by_year, breakdowns.ZONE_DENSITY_BY_YEAR_SQL),
    "company_growth_by_zone": (breakdowns.company_growth_by_zone, breakdowns.COMPANY_GROWTH_BY_ZONE_SQL),
    "top_companies_per_zone": (breakdowns.top_companies_per_zone, breakdowns.TOP_COMPANIES_PER_ZONE_SQL),
    "owner_zone_revenue": (breakdowns.owner_zone_revenue, breakdowns.OWNER_ZONE_REVENUE_SQL),
    "participants_band_matrix": (breakdowns.participants_band_matrix, breakdowns.PARTICIPANTS_BAND_MATRIX_SQL),
    "conflicting_versions": (breakdowns.conflicting_versions, breakdowns.CONFLICTING_VERSIONS_SQL),
    "owner_revenue_by_quarter": (breakdowns.owner_revenue_by_quarter, breakdowns.OWNER_REVENUE_BY_QUARTER_SQL),
    "company_first_close": (breakdowns.company_first_close, breakdowns.COMPANY_FIRST_CLOSE_SQL),
    "zone_growth_by_band": (breakdowns.zone_growth_by_band, breakdowns.ZONE_GROWTH_BY_BAND_SQL),
    "company_retention": (breakdowns.company_retention, breakdowns.COMPANY_RETENTION_SQL),
    "zone_currency_exposure": (breakdowns.zone_currency_exposure, breakdowns.ZONE_CURRENCY_EXPOSURE_SQL),
    "owner_win_concentration": (breakdowns.owner_win_concentration, breakdowns.OWNER_WIN_CONCENTRATION_SQL),
    "company_reactivation": (follow_up.company_reactivation, follow_up.COMPANY_REACTIVATION_SQL),
    "owner_quarter_streaks": (follow_up.owner_quarter_streaks, follow_up.OWNER_QUARTER_STREAKS_SQL),
    "company_id_variants": (follow_up.company_id_variants, follow_up.COMPANY_ID_VARIANTS_SQL),
    "opportunity_history": (deals.opportunity_history, deals.OPPORTUNITY_HISTORY_SQL),
    "reentered_opportunities": (deals.reentered_opportunities, deals.REENTERED_OPPORTUNITIES_SQL),
    "owner_handovers": (deals.owner_handovers, deals.OWNER_HANDOVERS_SQL),
    "dashboard_cube": (cubes.dashboard_cube, cubes.DASHBOARD_CUBE_SQL),
    "revenue_change_drivers": (cubes.revenue_change_drivers, cubes.REVENUE_CHANGE_DRIVERS_SQL),
    "quarantine_load": (quarantine.quarantine_load, quarantine.QUARANTINE_LOAD_SQL),
    "export_file_summary": (files.export_file_summary, files.EXPORT_FILE_SUMMARY_SQL),
    "report_bundle": (publish.report_bundle, publish.REPORT_BUNDLE_SQL),
    "detail_csv_export": (publish.detail_csv_export, publish.DETAIL_CSV_EXPORT_SQL),
    "streaming_monthly_zone_revenue": (None, ingest.STREAMING_MONTHLY_ZONE_REVENUE_SQL),
}


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, list):
        return tuple(v)
    return v


def sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-8, abs_tol=1e-6)
    return a == b


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for t in ("opportunity_export", "fx_rates", "export_lines"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{small}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", [n for n, (q, _) in PAIRS.items() if q is not None])
def test_query_matches_sql(spark, small, duck, name):
    query, sql = PAIRS[name]
    got_df = query(spark, small)
    rel = duck.sql(sql)
    assert got_df.columns == rel.columns
    got = sorted((tuple(norm(v) for v in r) for r in got_df.collect()), key=sort_key)
    exp = sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=sort_key)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert all(same(a, b) for a, b in zip(g, e)), (g, e)
