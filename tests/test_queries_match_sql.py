"""Compare each built-in query with its reference SQL on the sample and edge-case tables."""

from collections.abc import Callable
from importlib import import_module

import pytest

from caskline.queries import (
    cycles,
    editing,
    editing_sql,
    insights,
    insights_sql,
    loading,
    quality,
    revenue,
    revenue_sql,
    streams,
)
from caskline.queries.catalog import discover_queries
from caskline.session import overridden
from tests.awkward import generate_edge_case_tables, write_snapshot
from tests.support import assert_matches_sql, get_data_dir

# These queries have columns that cannot be expressed in SQL. Separate tests cover those columns.
QUERIES_WITH_PARTIAL_SQL = {
    editing.compact_target: (editing_sql.TARGET_YEARS, "file_count"),
    insights.store_revenue_forecast: (
        insights_sql.STORE_MONTH_ACTUALS,
        "forecast_sales",
    ),
    insights.fill_missing_category: (insights_sql.PRODUCT_ROLES, "predicted_category"),
    revenue.sales_star_schema: (
        revenue_sql.FACTS_WITH_MEMBERS,
        "store_key",
        "item_key",
    ),
}
QUERIES_WITHOUT_SQL = {
    "notification_outbox",
    "approx_distinct_counts",
    "approx_sale_quantiles",
    "store_segments",
}

# These queries choose a join strategy based on the size or hot keys of one side of the join.
METRICS_QUERIES = [
    cycles.run_log,
    editing.delete_by_key,
    editing.merge_upsert,
    editing.sync_target_from_changes,
    editing.target_dedup,
    insights.items_bought_together,
    insights.store_identity_groups,
    loading.load_history,
    quality.archive_removed_rows,
    quality.delete_preview,
    quality.missed_corrections,
    quality.redelivered_lines,
    revenue.clean_sales,
    streams.stream_annual_revenue,
]


def statement(query: Callable) -> str | None:
    """Return the SQL constant named after the query from its sibling ``_sql`` module, or None if absent."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


SQL_BY_QUERY = {
    query: statement(query) for query in discover_queries().values() if statement(query)
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def snapshot(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return get_data_dir("sf0.001")
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


def test_every_query_has_reference_sql_or_is_exempt():
    without_sql = {
        name
        for name, query in discover_queries().items()
        if query not in SQL_BY_QUERY | QUERIES_WITH_PARTIAL_SQL
    }
    assert without_sql == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_result_matches_sql(spark, snapshot, query):
    assert_matches_sql(query(spark, snapshot), SQL_BY_QUERY[query], snapshot)


@pytest.mark.parametrize("query", METRICS_QUERIES, ids=lambda query: query.__name__)
def test_result_matches_sql_with_broadcast_disabled(
    spark, tmp_path, monkeypatch, query
):
    snapshot_dir = write_snapshot(tmp_path, generate_edge_case_tables(seed=3))
    monkeypatch.setattr("caskline.operators.joins.HOT_KEY_ROWS", 5)
    monkeypatch.setattr("caskline.operators.joins.MAX_HOT_KEYS", 3)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            query(spark, snapshot_dir), SQL_BY_QUERY[query], snapshot_dir
        )


@pytest.mark.parametrize(
    "query", QUERIES_WITH_PARTIAL_SQL, ids=lambda query: query.__name__
)
def test_exact_columns_match_sql(spark, snapshot, query):
    sql, *excluded_columns = QUERIES_WITH_PARTIAL_SQL[query]
    assert_matches_sql(query(spark, snapshot).drop(*excluded_columns), sql, snapshot)
