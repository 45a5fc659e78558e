"""Every analysis against its reference SQL, run by DuckDB over the same raw
extracts, on the regular and the dirty test folders."""

from __future__ import annotations

import pytest

from grantlens.plans import categories, clean, cube, geography, hubs, international, owners, rankings, technology, trends
from grantlens.plans.model import PatentData

from .conftest import duck_views, rows_of, same_rows

ANALYSES = {
    "top_inventors": (rankings.top_inventors, rankings.TOP_INVENTORS_SQL, True),
    "top_companies": (rankings.top_companies, rankings.TOP_COMPANIES_SQL, True),
    "patent_details": (rankings.patent_details, rankings.PATENT_DETAILS_SQL, True),
    "above_average_inventors": (rankings.above_average_inventors, rankings.ABOVE_AVERAGE_INVENTORS_SQL, True),
    "inventor_rankings": (rankings.inventor_rankings, rankings.INVENTOR_RANKINGS_SQL, False),
    "inventor_rankings_all": (rankings.inventor_rankings_all, rankings.INVENTOR_RANKINGS_ALL_SQL, False),
    "top_companies_by_name": (rankings.top_companies_by_name, rankings.TOP_COMPANIES_BY_NAME_SQL, True),
    "inventor_profiles": (rankings.inventor_profiles, rankings.INVENTOR_PROFILES_SQL, True),
    "top_inventor_countries": (rankings.top_inventor_countries, rankings.TOP_INVENTOR_COUNTRIES_SQL, True),
    "company_shares": (rankings.company_shares, rankings.COMPANY_SHARES_SQL, True),
    "yearly_trends": (trends.yearly_trends, trends.YEARLY_TRENDS_SQL, True),
    "corpus_summary": (trends.corpus_summary, trends.CORPUS_SUMMARY_SQL, True),
    "rolling_average": (trends.rolling_average, trends.ROLLING_AVERAGE_SQL, True),
    "recent_peak": (trends.recent_peak, trends.RECENT_PEAK_SQL, True),
    "period_stats": (trends.period_stats, trends.PERIOD_STATS_SQL, True),
    "decade_averages": (trends.decade_averages, trends.DECADE_AVERAGES_SQL, True),
    "top_countries": (geography.top_countries, geography.TOP_COUNTRIES_SQL, True),
    "top_countries_known": (geography.top_countries_known, geography.TOP_COUNTRIES_KNOWN_SQL, True),
    "country_counts": (geography.country_counts, geography.COUNTRY_COUNTS_SQL, True),
    "country_distribution": (geography.country_distribution, geography.COUNTRY_DISTRIBUTION_SQL, True),
    "countries_with_other": (geography.countries_with_other, geography.COUNTRIES_WITH_OTHER_SQL, True),
    "country_profile": (geography.country_profile, geography.COUNTRY_PROFILE_SQL, True),
    "country_concentration": (geography.country_concentration, geography.COUNTRY_CONCENTRATION_SQL, True),
    "country_shares": (geography.country_shares, geography.COUNTRY_SHARES_SQL, True),
    "country_decade_matrix": (geography.country_decade_matrix, geography.COUNTRY_DECADE_MATRIX_SQL, True),
    "assignee_country_counts": (geography.assignee_country_counts, geography.ASSIGNEE_COUNTRY_COUNTS_SQL, True),
    "category_breakdown": (categories.category_breakdown, categories.CATEGORY_BREAKDOWN_SQL, True),
    "category_trends": (categories.category_trends, categories.CATEGORY_TRENDS_SQL, True),
    "top_companies_by_category": (
        categories.top_companies_by_category, categories.TOP_COMPANIES_BY_CATEGORY_SQL, True),
    "category_companies_distinct": (
        categories.category_companies_distinct, categories.CATEGORY_COMPANIES_DISTINCT_SQL, True),
    "category_growth": (categories.category_growth, categories.CATEGORY_GROWTH_SQL, True),
    "growth_labels": (categories.growth_labels, categories.GROWTH_LABELS_SQL, False),
    "shortened_company_labels": (
        categories.shortened_company_labels, categories.SHORTENED_COMPANY_LABELS_SQL, False),
    "team_size_trends": (trends.team_size_trends, trends.TEAM_SIZE_TRENDS_SQL, True),
    "claims_per_year": (trends.claims_per_year, trends.CLAIMS_PER_YEAR_SQL, True),
    "inventor_gender_share": (trends.inventor_gender_share, trends.INVENTOR_GENDER_SHARE_SQL, True),
    "withdrawn_share": (trends.withdrawn_share, trends.WITHDRAWN_SHARE_SQL, True),
    "country_collaboration": (international.country_collaboration, international.COUNTRY_COLLABORATION_SQL, False),
    "inventor_mobility": (international.inventor_mobility, international.INVENTOR_MOBILITY_SQL, False),
    "country_specialisation": (international.country_specialisation, international.COUNTRY_SPECIALISATION_SQL, False),
    "cpc_class_trends": (technology.cpc_class_trends, technology.CPC_CLASS_TRENDS_SQL, False),
    "technology_convergence": (technology.technology_convergence, technology.TECHNOLOGY_CONVERGENCE_SQL, False),
    "unify_company_owners": (owners.unify_company_owners, owners.UNIFY_COMPANY_OWNERS_SQL, False),
    "dashboard_cube": (cube.dashboard_cube, cube.DASHBOARD_CUBE_SQL, False),
    "innovation_hubs": (hubs.innovation_hubs, hubs.INNOVATION_HUBS_SQL, False),
    "inventor_moves": (owners.inventor_moves, owners.INVENTOR_MOVES_SQL, False),
}

TABLES = ("patents", "inventors", "companies", "relationships", "categories", "inventor_links", "company_links")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setting(request, spark, sf001, odd):
    folder = sf001 if request.param == "sf0.01" else odd
    return PatentData.read(spark, folder), duck_views(folder)


@pytest.mark.parametrize("table", TABLES)
def test_clean_tables(setting, table):
    data, con = setting
    expected = con.execute(clean.CLEAN_TABLES_SQL + f" SELECT * FROM {table}").fetchall()
    got = rows_of(getattr(data, table))
    assert same_rows(got, [tuple(map(_norm, r)) for r in expected])


def _norm(v):
    from .conftest import normalise

    return normalise(v)


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_analysis(setting, name):
    data, con = setting
    fn, sql, ordered = ANALYSES[name]
    got = rows_of(fn(data))
    expected = [tuple(map(_norm, r)) for r in con.execute(sql).fetchall()]
    if ordered:
        assert got == expected
    else:
        assert same_rows(got, expected)


def test_stored_tables_give_the_same_answers(spark, sf001, tmp_path):
    """Analyses over loaded clean tables equal those over raw extracts."""
    from grantlens.plans import jobs

    jobs.load_clean_tables(spark, sf001, str(tmp_path / "clean")).collect()
    stored = jobs.stored_data(spark, str(tmp_path / "clean"))
    raw = PatentData.read(spark, sf001)
    for name in ("top_inventors", "country_distribution", "top_companies_by_category", "patent_details",
                 "inventor_rankings", "category_growth"):
        fn = ANALYSES[name][0]
        assert rows_of(fn(stored)) == rows_of(fn(raw)), name


def _job_cases():
    from grantlens.plans import batches, jobs, network, quarantine
    from grantlens.streaming import links, patents

    return {
        "land_raw_extracts": (jobs.run_land_raw_extracts, jobs.LAND_RAW_EXTRACTS_SQL),
        "clean_patents": (jobs.run_clean_patents, jobs.CLEAN_PATENTS_SQL),
        "clean_inventors": (jobs.run_clean_inventors, jobs.CLEAN_INVENTORS_SQL),
        "clean_companies": (jobs.run_clean_companies, jobs.CLEAN_COMPANIES_SQL),
        "clean_relationships": (jobs.run_clean_relationships, jobs.CLEAN_RELATIONSHIPS_SQL),
        "classify_primary_cpc": (jobs.run_classify_primary_cpc, jobs.CLASSIFY_PRIMARY_CPC_SQL),
        "classify_by_patent_type": (jobs.run_classify_by_patent_type, jobs.CLASSIFY_BY_PATENT_TYPE_SQL),
        "load_clean_tables": (jobs.run_load_clean_tables, jobs.LOAD_CLEAN_TABLES_SQL),
        "check_keys": (jobs.run_check_keys, jobs.CHECK_KEYS_SQL),
        "number_relationships": (jobs.run_number_relationships, jobs.NUMBER_RELATIONSHIPS_SQL),
        "capped_load": (jobs.run_capped_load, jobs.CAPPED_LOAD_SQL),
        "clean_csv_round_trip": (jobs.run_clean_csv_round_trip, jobs.CLEAN_CSV_ROUND_TRIP_SQL),
        "category_report": (jobs.run_category_report, jobs.CATEGORY_REPORT_SQL),
        "refresh_all": (jobs.run_refresh_all, jobs.REFRESH_ALL_SQL),
        "merge_weekly_grants": (batches.run_merge_weekly_grants, batches.MERGE_WEEKLY_GRANTS_SQL),
        "merge_link_batches": (batches.run_merge_link_batches, batches.MERGE_LINK_BATCHES_SQL),
        "stream_clean_patents": (patents.run_stream_clean_patents, patents.STREAM_CLEAN_PATENTS_SQL),
        "stream_yearly_counts": (patents.run_stream_yearly_counts, patents.STREAM_YEARLY_COUNTS_SQL),
        "stream_inventor_counts": (links.run_stream_inventor_counts, links.STREAM_INVENTOR_COUNTS_SQL),
        "stream_relationships": (links.run_stream_relationships, links.STREAM_RELATIONSHIPS_SQL),
        "quarantine_raw_rows": (quarantine.run_quarantine_raw_rows, quarantine.QUARANTINE_RAW_ROWS_SQL),
        "coinventor_components": (network.run_coinventor_components, network.COINVENTOR_COMPONENTS_SQL),
        "largest_collaboration_clusters": (
            network.run_largest_collaboration_clusters, network.LARGEST_COLLABORATION_CLUSTERS_SQL),
        "collaboration_cluster_sizes": (
            network.run_collaboration_cluster_sizes, network.COLLABORATION_CLUSTER_SIZES_SQL),
    }


JOB_NAMES = sorted(_job_cases())


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_reference_sql(spark, odd, name):
    run, sql = _job_cases()[name]
    got = rows_of(run(spark, odd))
    expected = [tuple(map(_norm, r)) for r in duck_views(odd).execute(sql).fetchall()]
    assert same_rows(got, expected)
