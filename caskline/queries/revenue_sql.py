"""DuckDB SQL equivalents of the queries in :mod:`caskline.queries.revenue`."""

from caskline.queries.shared_sql import (
    AS_OF_SQL,
    MERGED_TARGET,
    SALE_COLUMNS_SQL,
    UNMERGED_ROWS,
    rounded_sum_sql,
    annual_revenue_sql,
)
from caskline.schema import KEY

_TARGET_WITH_PENDING = f"""(
    SELECT {SALE_COLUMNS_SQL}, false AS pending FROM liquor_target UNION ALL SELECT {SALE_COLUMNS_SQL}, true FROM {UNMERGED_ROWS}
)"""

ANNUAL_REVENUE = annual_revenue_sql("liquor_target")

RANKED_REVENUE = f"{ANNUAL_REVENUE} ORDER BY yearly NULLS LAST, sales DESC NULLS FIRST"

REVENUE_AFTER_MERGE = annual_revenue_sql(MERGED_TARGET)

ANNUAL_REVENUE_INCREMENTAL = f"""
SELECT store_name, city, year(date)::INT AS yearly, bool_and(pending) AS is_new,
       count(*) FILTER (pending) AS rows_added,
       {rounded_sum_sql("IF(pending, NULL, sale_dollars)")} AS sales_before, {rounded_sum_sql("sale_dollars")} AS sales_after
FROM {_TARGET_WITH_PENDING}
GROUP BY ALL
HAVING rows_added > 0
"""

YEAR_TABLES = """
SELECT year(date)::INT AS sale_year, store_name, sum(sale_dollars) AS total_sales,
       sum(bottles_sold)::DECIMAL(38, 0) AS total_bottles_sold
FROM liquor_landing
WHERE year(date) BETWEEN 2019 AND 2023
GROUP BY ALL
"""

YEAR_RESULTS = (
    f"SELECT * EXCLUDE (sale_year) FROM ({YEAR_TABLES}) WHERE sale_year = 2021"
)

STORE_TOTALS = (
    f"SELECT * EXCLUDE (sale_year) FROM ({YEAR_TABLES}) WHERE sale_year = 2019"
)

DISTINCT_STORE_TOTALS = (
    f"SELECT DISTINCT * EXCLUDE (sale_year) FROM ({YEAR_TABLES}) WHERE sale_year = 2020"
)

RANKED_STORE_TOTALS = f"""
SELECT * EXCLUDE (sale_year) FROM ({YEAR_TABLES}) WHERE sale_year = 2023 ORDER BY total_sales DESC NULLS FIRST
"""

STORE_DETAIL = """
SELECT store_name, sale_dollars, date, bottles_sold FROM liquor_landing WHERE store_name = 'GRAND QUILLOVAR DEPOT'
"""

TARGET_ROWS = "SELECT * FROM liquor_target"

SALES_OF_YEAR = (
    f"SELECT row_id, {SALE_COLUMNS_SQL} FROM liquor_landing WHERE year(date) = 2022"
)

SALE_YEARS = """
SELECT year(date)::INT AS yearly, count(*) AS line_count, min(date) AS first_day, max(date) AS last_day
FROM liquor_landing
GROUP BY ALL
"""

TOP_STORES_PER_YEAR = f"""
WITH stores AS (
    SELECT year(date)::INT AS yearly, store_name, city, {rounded_sum_sql("sale_dollars")} AS sales
    FROM liquor_target
    WHERE date IS NOT NULL AND sale_dollars IS NOT NULL
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY yearly ORDER BY sales DESC))::INT AS sales_rank,
       sales / nullif(round(sum(sales) OVER (PARTITION BY yearly), 2), 0) AS share
FROM stores
QUALIFY sales_rank <= 10
"""

STORE_GROWTH = f"""
SELECT store_name, sale_year::INT AS sale_year,
       coalesce({rounded_sum_sql("IF(year(date) = sale_year, sale_dollars, 0)")}, 0) AS total_sales,
       coalesce({rounded_sum_sql("IF(year(date) < sale_year, sale_dollars, 0)")}, 0) AS previous_sales,
       IF(previous_sales > 0, total_sales / previous_sales, NULL) AS sales_ratio,
       coalesce(sum(bottles_sold) FILTER (year(date) = sale_year), 0)::BIGINT AS total_bottles,
       coalesce(sum(bottles_sold) FILTER (year(date) < sale_year), 0)::BIGINT AS previous_bottles
FROM liquor_landing JOIN range(2020, 2024) years(sale_year) ON sale_year - year(date) IN (0, 1)
GROUP BY store_name, years.sale_year
"""

REVENUE_ROLLUP = f"""
SELECT (3 - grouping(yearly) - grouping(county) - grouping(city))::INT AS depth, yearly, county, city,
       count(*) AS line_count, {rounded_sum_sql("sale_dollars")} AS sales, sum(bottles_sold)::BIGINT AS bottles,
       count(DISTINCT store_number) AS stores
FROM (SELECT *, year(date)::INT AS yearly FROM liquor_target)
GROUP BY ROLLUP (yearly, county, city)
"""

DAILY_REVENUE_TREND = """
WITH calendar AS (
    SELECT county, unnest(range(DATE '2018-12-01', DATE '2024-01-01', INTERVAL 1 DAY))::DATE AS sale_day
    FROM (SELECT DISTINCT county FROM liquor_target WHERE year(date) BETWEEN 2019 AND 2023)
), days AS (
    SELECT calendar.county, sale_day, coalesce(sum(sale_dollars::DECIMAL(30, 8)), 0) AS amount
    FROM calendar LEFT JOIN liquor_target sold
        ON sold.county IS NOT DISTINCT FROM calendar.county AND sold.date = sale_day
    GROUP BY ALL
)
SELECT county, sale_day, round(amount, 2)::DOUBLE AS sales,
       round(sum(amount) OVER (PARTITION BY county ORDER BY sale_day ROWS 27 PRECEDING), 2)::DOUBLE
           AS sales_28_days,
       round(sum(amount) OVER (PARTITION BY county, year(sale_day) ORDER BY sale_day), 2)::DOUBLE
           AS sales_year_to_date
FROM days
QUALIFY year(sale_day) >= 2019
"""

ANALYTICS_DASHBOARD = f"""
WITH labelled AS (
    SELECT *, unnest(['year', 'month', 'store', 'county', 'category', 'vendor']) AS tile,
           unnest([NULL, strftime(date, '%m'), store_name, county, category_name, vendor_name]) AS label
    FROM {_TARGET_WITH_PENDING}
), figures AS (
    SELECT tile, year(date)::INT AS yearly, label, count(*) FILTER (NOT pending) AS line_count,
           coalesce(sum(bottles_sold) FILTER (NOT pending), 0)::BIGINT AS bottles,
           coalesce({rounded_sum_sql("IF(pending, 0, volume_sold_liters)")}, 0) AS liters,
           coalesce({rounded_sum_sql("IF(pending, 0, sale_dollars)")}, 0) AS sales,
           count(*) FILTER (pending) AS pending_lines,
           coalesce({rounded_sum_sql("IF(pending, sale_dollars, 0)")}, 0) AS pending_sales
    FROM labelled
    GROUP BY ALL
)
SELECT tile, yearly, label, line_count, bottles, liters, sales,
       sales / nullif(max(sales) FILTER (tile = 'year') OVER (PARTITION BY yearly), 0) AS share,
       pending_lines, pending_sales
FROM figures
"""

YEAR_TABLES_BY_NAME = f"""
WITH earlier AS (
    FROM (
        SELECT row_id, {SALE_COLUMNS_SQL} FROM liquor_landing
        UNION ALL
        SELECT row_id, {SALE_COLUMNS_SQL} FROM landing_changes WHERE change_action = 'DELETE'
    ) ANTI JOIN (FROM landing_changes WHERE change_action = 'INSERT') USING (row_id)
), totals AS (
    SELECT is_live, year(date)::INT AS sale_year, store_name, {rounded_sum_sql("sale_dollars")} AS sales,
           sum(bottles_sold)::DECIMAL(38, 0) AS bottles
    FROM (SELECT false AS is_live, {SALE_COLUMNS_SQL} FROM earlier UNION ALL SELECT true, {SALE_COLUMNS_SQL} FROM liquor_landing)
    WHERE year(date) BETWEEN 2019 AND 2023
    GROUP BY ALL
)
SELECT coalesce(stored.sale_year, live.sale_year) AS sale_year,
       coalesce(stored.store_name, live.store_name) AS store_name,
       stored.sales AS stored_sales, stored.bottles AS stored_bottles,
       live.sales AS live_sales, live.bottles AS live_bottles,
       CASE WHEN stored.sale_year IS NULL THEN 'new' WHEN live.sale_year IS NULL THEN 'gone'
            WHEN stored.sales IS DISTINCT FROM live.sales OR stored.bottles IS DISTINCT FROM live.bottles THEN 'stale'
            ELSE 'same' END AS state
FROM (FROM totals WHERE NOT is_live) stored FULL JOIN (FROM totals WHERE is_live) live
    ON stored.sale_year = live.sale_year AND stored.store_name IS NOT DISTINCT FROM live.store_name
"""

REVENUE_BRIDGE = f"""
WITH sold AS (
    FROM liquor_target WHERE COLUMNS(['date', 'item_number', 'bottles_sold', 'sale_dollars']) IS NOT NULL
), years AS (
    SELECT DISTINCT year(date)::INT AS yearly FROM sold WHERE year(date) - 1 IN (SELECT year(date) FROM sold)
), items AS (
    SELECT yearly, category_name, item_number,
           coalesce(sum(sale_dollars) FILTER (year(date) < yearly), 0) AS s0,
           coalesce(sum(bottles_sold) FILTER (year(date) < yearly), 0) AS q0,
           coalesce(sum(sale_dollars) FILTER (year(date) = yearly), 0) AS s1,
           coalesce(sum(bottles_sold) FILTER (year(date) = yearly), 0) AS q1
    FROM years JOIN sold ON year(date) BETWEEN yearly - 1 AND yearly
    GROUP BY yearly, category_name, item_number
)
SELECT yearly, category_name, {rounded_sum_sql("s0")} AS previous_sales, {rounded_sum_sql("s1")} AS sales,
       round(sum(IF(q0 > 0 AND q1 > 0, s1 - q1 * s0 / q0, 0)), 6) AS price_effect,
       round(sum(IF(q0 > 0 AND q1 > 0, (q1 - q0) * s0 / q0, 0)), 6) AS volume_effect,
       round(sum(IF(q0 > 0 AND q1 > 0, 0, s1 - s0)), 6) AS range_effect
FROM items
GROUP BY yearly, category_name
"""

_NORMALIZED_NAMES = ", ".join(
    f"nullif(upper(replace(regexp_replace(trim({name}, ' '), ' +', ' ', 'g'), 'ß', 'ss')), '') AS {name}"
    for name in ("store_name", "address", "city", "county")
)
_NORMALIZED_CODES = ", ".join(
    rf"nullif(regexp_replace(trim({name}, ' '), '^([0-9]+)\.0$', '\1'), '') AS {name}"
    for name in ("zip_code", "county_number", "category")
)
CLEAN_SALES = f"""
WITH tidy AS (
    SELECT * REPLACE ({_NORMALIZED_NAMES}, {_NORMALIZED_CODES}) FROM (SELECT {SALE_COLUMNS_SQL} FROM liquor_target)
), usual AS (
    SELECT county, county_number AS usual_number FROM tidy WHERE county_number IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY county ORDER BY count(*) DESC, county_number) = 1
)
SELECT * EXCLUDE (usual_number) REPLACE (
    IF(regexp_full_match(zip_code, '[0-9]{{1,4}}'), lpad(zip_code, 5, '0'), zip_code) AS zip_code,
    coalesce(county_number, usual_number) AS county_number
)
FROM tidy LEFT JOIN usual USING (county)
"""


def _dimension_columns_sql(key_column: str, *attributes: str) -> str:
    latest_value_exprs = (f"""IF({key_column} IS NULL, NULL, first_value({name}) OVER (
            PARTITION BY {key_column} ORDER BY {name} IS NULL, IF(date <= {AS_OF_SQL}, date, NULL) DESC NULLS LAST, {name}
        )) AS {name}""" for name in attributes)
    return ", ".join([key_column, *latest_value_exprs])


FACTS_WITH_MEMBERS = f"""
SELECT {KEY}, date, bottles_sold, sale_dollars,
       {_dimension_columns_sql("store_number", "store_name", "city", "county")},
       {_dimension_columns_sql("item_number", "item_description", "category_name", "vendor_name")}
FROM {MERGED_TARGET}
"""
