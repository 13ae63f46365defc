"""Jobs that materialize derived tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caskline.analytics import dashboard, revenue
from caskline.operators.changes import get_landing_as_of
from caskline.operators.cleaning import clean_sales
from caskline.schema import LANDING_SCHEMA, PUBLISHED_SCHEMAS
from caskline.session import cached
from caskline.sources.table import Table, new_label
from caskline.sources.warehouse import Warehouse

REPORTED_YEARS = range(2019, 2024)


def rebuild_revenue(warehouse: Warehouse, label: str | None = None) -> None:
    """Overwrite the annual revenue table with totals recomputed from the full target."""
    _write_revenue(warehouse, revenue.annual_revenue(warehouse.target.read()), label)


def refresh_revenue(warehouse: Warehouse, label: str | None = None) -> None:
    """Refresh the annual revenue table from the target, incrementally where possible.

    If the target has only had appends since the last refresh, just the new rows are added to the totals. The sums
    are exact, so the result matches a full rebuild. Any other change to the target triggers a rebuild.
    """
    state = warehouse.bookmark("revenue").load()
    appends = warehouse.target.appends_since(state.get("target"))
    if appends is None or state["revenue"] != warehouse.revenue.position():
        rebuild_revenue(warehouse, label)
    else:
        _write_revenue(
            warehouse,
            revenue.update_annual_revenue(
                warehouse.revenue.read(), warehouse.target.scan(*appends)
            ),
            label,
        )


def _write_revenue(
    warehouse: Warehouse, totals_df: DataFrame, label: str | None
) -> None:
    if label and warehouse.revenue.find(label):
        return
    position = warehouse.target.position()
    warehouse.bookmark("revenue").save(
        target=position, revenue=warehouse.revenue.replace(totals_df, label).number
    )


def write_year_tables(
    warehouse: Warehouse,
    years: Sequence[int] = REPORTED_YEARS,
    landing_df: DataFrame | None = None,
) -> dict[int, Table]:
    """Write landing totals by store name to a new ``sales_<year>`` table for each year.

    Landing, or the snapshot passed as ``landing_df``, is read once for all years. If any table already exists,
    raise ``FileExistsError`` before writing, unless it was left by an interrupted call, which is then resumed.
    """
    tables = {year: warehouse.year_table(year) for year in years}
    bookmark = warehouse.bookmark("year-tables")
    label = bookmark.load().get("label") or new_label("years")
    if existing_names := [
        table.name
        for table in tables.values()
        if any(write.label != label for write in table.writes())
    ]:
        raise FileExistsError(f"already stored: {', '.join(existing_names)}")
    bookmark.save(label=label)
    year_range = min(years), max(years)
    landing_df = (
        warehouse.landing.read_years(*year_range) if landing_df is None else landing_df
    )
    with cached(
        revenue.compute_store_totals_by_year(landing_df, *year_range)
    ) as totals_df:
        for year, table in tables.items():
            table.replace(totals_df.filter(col("sale_year") == year), label)
    bookmark.clear()
    return tables


def check_year_tables(
    warehouse: Warehouse, years: Sequence[int] = REPORTED_YEARS
) -> DataFrame:
    """Reconcile each ``sales_<year>`` view with the current output of the ``year_results`` SQL function."""
    warehouse.create_views()
    revenue.register_year_results(warehouse.landing.read())

    def union_years(relation_template: str) -> DataFrame:
        selects = (
            f"SELECT {year:d} AS sale_year, * FROM {relation_template.format(year)}"
            for year in years
        )
        return warehouse.spark.sql(" UNION ALL ".join(selects))

    return revenue.compare_store_totals(
        union_years("sales_{:d}"), union_years("year_results({:d})")
    )


def publish_clean_sales(warehouse: Warehouse) -> Table:
    """Overwrite the cleaned copy of the target, leaving the target unchanged."""
    table = warehouse.table("liquor_clean", PUBLISHED_SCHEMAS["liquor_clean"])
    table.replace(clean_sales(warehouse.target.read()))
    return table


def refresh_dashboard(warehouse: Warehouse) -> Table:
    """Overwrite the tiles table that backs the sales dashboard."""
    tiles_df = dashboard.build_dashboard_tiles(
        warehouse.target.read(), warehouse.landing.read()
    )
    table = warehouse.table("dashboard_tiles", tiles_df.schema)
    table.replace(tiles_df)
    return table


def restore_landing(warehouse: Warehouse, timestamp: datetime) -> Table:
    """Write a snapshot of landing as of ``timestamp`` to a separate table, leaving the live tables unchanged."""
    table = warehouse.table("liquor_landing_restored", LANDING_SCHEMA)
    table.replace(
        get_landing_as_of(warehouse.landing.read(), warehouse.changes.read(), timestamp)
    )
    return table
