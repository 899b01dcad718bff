"""Every dashboard report against its DuckDB statement, on clean and odd tables."""

import pytest

from slowlens import jobs
from slowlens.plans import reports as R

from compare import assert_same, duck

REPORTS = {
    "overview_kpis": (R.OVERVIEW_KPIS_SQL, False),
    "cluster_comparison": (R.CLUSTER_COMPARISON_SQL, True),
    "cluster_counts": (R.CLUSTER_COUNTS_SQL, True),
    "count_trend": (R.COUNT_TREND_SQL, False),
    "duration_trend": (R.DURATION_TREND_SQL, False),
    "top_commands": (R.TOP_COMMANDS_SQL, True),
    "command_distribution": (R.COMMAND_DISTRIBUTION_SQL, True),
    "cluster_commands": (R.CLUSTER_COMMANDS_SQL, True),
    "duration_histogram": (R.DURATION_HISTOGRAM_SQL, True),
    "cluster_duration_histogram": (R.CLUSTER_DURATION_HISTOGRAM_SQL, True),
    "shard_distribution": (R.SHARD_DISTRIBUTION_SQL, True),
    "slow_query_details": (R.SLOW_QUERY_DETAILS_SQL, False),
    "cluster_names": (R.CLUSTER_NAMES_SQL, True),
    "ingestion_check": (R.INGESTION_CHECK_SQL, False),
    "slowest_entries": (R.SLOWEST_ENTRIES_SQL, True),
    "export_lag": (R.EXPORT_LAG_SQL, False),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_report_matches_sql(spark, request, name, tables_fixture):
    tables = request.getfixturevalue(tables_fixture)
    sql, ordered = REPORTS[name]
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), sql, ordered=ordered)


def test_slow_query_details_is_slowest_first(spark, sf_small):
    durations = [r.Duration_ms for r in jobs.slow_query_details(spark, sf_small).collect()]
    assert durations == sorted(durations, reverse=True)


FILTERS = {
    "filter_time_range": "FILTER_TIME_RANGE_SQL",
    "filter_min_duration": "FILTER_MIN_DURATION_SQL",
    "filter_command": "FILTER_COMMAND_SQL",
    "filter_cluster": "FILTER_CLUSTER_SQL",
    "filter_combined": "FILTER_COMBINED_SQL",
    "conform_log_schema": "CONFORM_LOG_SCHEMA_SQL",
}


@pytest.mark.parametrize("name", sorted(FILTERS))
@pytest.mark.parametrize("tables_fixture", ["sf_small", "odd"])
def test_filter_matches_sql(spark, request, name, tables_fixture):
    from slowlens.operators import filters

    tables = request.getfixturevalue(tables_fixture)
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), getattr(filters, FILTERS[name]))
