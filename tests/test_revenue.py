from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from caskline.analytics import revenue
from caskline.plans import publish
from caskline.queries import revenue as queries
from caskline.schema import STORE_TOTALS_SCHEMA
from tests.awkward import write_snapshot
from tests.faults import Crash, crash_after_write
from tests.support import NOW, make_landing_df, sale, make_target_df, values

SALES = [
    sale(store_name="small", sale_dollars=1.0),
    sale(store_name="undated", sale_dollars=99.0, date=None),
    sale(store_name="large", sale_dollars=5.0, bottles_sold=2**63 - 1),
    sale(store_name="large", sale_dollars=-1.0, bottles_sold=2**63 - 1),
    sale(store_name="no amount"),
    sale(store_name="earlier", sale_dollars=0.5, date=date(2020, 12, 31)),
]


@pytest.mark.parametrize(
    "query, names",
    [
        (queries.annual_revenue, ["earlier", "no amount", "large", "small", "undated"]),
        (queries.ranked_revenue, ["earlier", "no amount", "large", "small", "undated"]),
        (
            partial(queries.ranked_store_totals, year=2021),
            ["no amount", "large", "small"],
        ),
        (queries.year_tables, ["earlier", "no amount", "large", "small"]),
        (queries.year_results, ["no amount", "large", "small"]),
    ],
)
def test_null_sorts_as_the_largest_value(spark, tmp_path, query, names):
    landing_rows = [
        {**row, "row_id": row_id, "loaded_at": NOW} for row_id, row in enumerate(SALES)
    ]
    snapshot_dir = write_snapshot(
        tmp_path, {"liquor_target": SALES, "liquor_landing": landing_rows}
    )
    assert [row.store_name for row in query(spark, snapshot_dir).collect()] == names


def test_sql_table_function_accepts_any_year(spark, warehouse):
    landing_df = make_landing_df(spark, *SALES)
    revenue.register_year_results(landing_df, "totals_of")
    assert values(spark.sql("SELECT * FROM totals_of(2020 + 1)")) == values(
        revenue.compute_store_totals(landing_df, 2021)
    )
    assert spark.sql(
        "SELECT * FROM totals_of(1999) UNION ALL SELECT * FROM totals_of(NULL)"
    ).isEmpty()

    output_table = warehouse.table("large_stores", STORE_TOTALS_SCHEMA)
    output_table.replace(
        spark.sql("SELECT * FROM totals_of(2021) WHERE total_sales > 1")
    )
    assert values(output_table.read()) == [("large", 4.0, Decimal(2**64 - 2))]


def test_year_tables_are_standalone_parquet_and_never_overwritten(spark, warehouse):
    warehouse.landing.append(make_landing_df(spark, *SALES))
    tables = publish.write_year_tables(warehouse, [2019, 2020])
    assert spark.read.parquet(tables[2019].current()[0].path).isEmpty()
    assert values(spark.read.parquet(tables[2020].current()[0].path), "store_name") == [
        "earlier"
    ]
    with pytest.raises(FileExistsError, match="sales_2020"):
        publish.write_year_tables(warehouse, [2021, 2020])
    assert not warehouse.table("sales_2021", STORE_TOTALS_SCHEMA).writes()


def test_retry_after_crash_writes_each_year_table_once(spark, warehouse):
    warehouse.landing.append(make_landing_df(spark, *SALES))
    with crash_after_write("sales_2020"), pytest.raises(Crash):
        publish.write_year_tables(warehouse, [2020, 2021])
    assert [
        len(table.writes())
        for table in publish.write_year_tables(warehouse, [2020, 2021]).values()
    ] == [1, 1]
    assert (
        values(publish.check_year_tables(warehouse, [2020, 2021]), "state")
        == ["same"] * 4
    )
    with pytest.raises(FileExistsError):
        publish.write_year_tables(warehouse, [2020, 2021])


def test_annual_revenue_does_not_overflow_on_large_amount(spark):
    assert values(
        revenue.annual_revenue(make_target_df(spark, sale(sale_dollars=1e307))), "sales"
    ) == [pytest.approx(1e307)]
