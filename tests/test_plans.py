"""Plan shape: pruned scans, no Python in the analysis plans, no
single-partition window over unbounded input."""

from __future__ import annotations

import pytest

from grantlens.plans import categories, geography, rankings, trends
from grantlens.plans.model import PatentData


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [rankings.top_inventors, rankings.inventor_rankings_all, geography.country_distribution,
     geography.country_decade_matrix, categories.top_companies_by_category, trends.rolling_average],
)
def test_no_python_in_analysis_plans(spark, sf001, fn):
    text = plan_text(fn(PatentData.read(spark, sf001)))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_scans_read_only_needed_columns(spark, sf001):
    df = rankings.top_companies(PatentData.read(spark, sf001))
    text = plan_text(df)
    assert "ReadSchema: struct<patent_id:string,assignee_id:string" in text
    assert "patent_title" not in text and "inventor_raw" not in text


def test_inventor_ranking_has_no_unpartitioned_window_over_inventors(spark, sf001):
    df = rankings.inventor_rankings_all(PatentData.read(spark, sf001))
    text = plan_text(df)
    # Positions come from a range-partitioned sort, ranks from histograms: no
    # ntile or row_number window over all inventors.
    assert "ntile(" not in text and "row_number()" not in text
