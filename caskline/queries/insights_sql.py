"""DuckDB reference SQL for :mod:`caskline.queries.insights`; for models, only the exactly computable columns."""

from caskline.queries.shared_sql import AS_OF_SQL, rounded_sum_sql
from caskline.schema import KEY

CATEGORY_MONTHLY_SHARE = f"""
WITH monthly AS (
    SELECT date_trunc('month', date)::DATE AS sale_month, category_name,
           coalesce({rounded_sum_sql("sale_dollars")}, 0) AS sales, coalesce({rounded_sum_sql("volume_sold_liters")}, 0) AS liters
    FROM liquor_target
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT own.*, own.sales / nullif(round(sum(own.sales) OVER (PARTITION BY own.sale_month), 2), 0) AS share,
       earlier.sales AS sales_year_before
FROM monthly own LEFT JOIN monthly earlier
    ON earlier.category_name IS NOT DISTINCT FROM own.category_name
    AND earlier.sale_month = own.sale_month - INTERVAL 12 MONTH
"""

TOP_ITEMS_PER_COUNTY = """
WITH sold AS (
    SELECT year(date)::INT AS yearly, county, item_number, item_description, bottles_sold,
           count(item_description) OVER (PARTITION BY year(date), county, item_number, item_description) AS uses
    FROM liquor_target
    WHERE date IS NOT NULL AND item_number IS NOT NULL AND bottles_sold IS NOT NULL
)
SELECT yearly, county,
       (row_number() OVER (PARTITION BY yearly, county ORDER BY sum(bottles_sold) DESC, item_number))::INT
           AS item_rank,
       item_number, first(item_description ORDER BY uses DESC, item_description) AS item_description,
       sum(bottles_sold)::BIGINT AS bottles
FROM sold
GROUP BY yearly, county, item_number
QUALIFY item_rank <= 5
"""

VENDOR_MARGIN = f"""
SELECT year(date)::INT AS yearly, vendor_number,
       first(vendor_name ORDER BY date DESC, vendor_name) FILTER (vendor_name IS NOT NULL) AS vendor_name,
       {rounded_sum_sql("sale_dollars")} AS sales, {rounded_sum_sql("bottles_sold * state_bottle_cost")} AS cost,
       {rounded_sum_sql("sale_dollars - bottles_sold * state_bottle_cost")} AS margin,
       IF(sales > 0, margin / sales, NULL) AS margin_rate
FROM liquor_target
WHERE date IS NOT NULL AND sale_dollars + bottles_sold + state_bottle_cost IS NOT NULL
GROUP BY yearly, vendor_number
"""

ITEM_PRICE_CHANGES = """
WITH daily AS (
    SELECT item_number, date, state_bottle_retail AS price
    FROM liquor_target
    WHERE item_number IS NOT NULL AND date IS NOT NULL AND price IS NOT NULL
    GROUP BY item_number, date, price
    QUALIFY row_number() OVER (PARTITION BY item_number, date ORDER BY count(*) DESC, price) = 1
)
SELECT item_number, date AS changed_on, lag(date) OVER in_order AS previous_day,
       lag(price) OVER in_order AS old_price, price AS new_price
FROM daily
WINDOW in_order AS (PARTITION BY item_number ORDER BY date)
QUALIFY old_price <> new_price
"""

ITEMS_BOUGHT_TOGETHER = f"""
WITH contents AS (
    SELECT DISTINCT left({KEY}, -5) AS invoice, item_number AS item
    FROM liquor_target
    WHERE item_number IS NOT NULL AND bottles_sold > 0 AND length({KEY}) > 5
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS invoices FROM contents
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS invoices_both,
       a.invoices AS invoices_a, b.invoices AS invoices_b,
       count(*) * (SELECT count(DISTINCT invoice) FROM contents) / (a.invoices * b.invoices) AS lift
FROM counted a JOIN counted b ON a.invoice = b.invoice AND a.item < b.item
GROUP BY a.item, b.item, a.invoices, b.invoices
HAVING count(*) >= 3
"""

STORE_ORDER_RHYTHM = f"""
WITH order_days AS (
    SELECT store_number, date, date - lag(date) OVER (PARTITION BY store_number ORDER BY date) AS gap
    FROM liquor_target
    WHERE store_number IS NOT NULL AND date <= {AS_OF_SQL} AND bottles_sold > 0
    GROUP BY store_number, date
)
SELECT store_number, count(*) AS order_days, min(date) AS first_order, max(date) AS last_order,
       median(gap) AS median_gap_days, (({AS_OF_SQL})::DATE - last_order)::INT AS silent_days,
       coalesce(silent_days > 3 * median_gap_days, false) AS lapsed
FROM order_days
GROUP BY store_number
"""

STORE_NAME_HISTORY = """
WITH daily AS (
    SELECT store_number, date, store_name
    FROM liquor_target
    WHERE store_number IS NOT NULL AND store_name IS NOT NULL AND date IS NOT NULL
    GROUP BY store_number, date, store_name
    QUALIFY row_number() OVER (PARTITION BY store_number, date ORDER BY count(*) DESC, store_name) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY store_number ORDER BY date)
              - row_number() OVER (PARTITION BY store_number, store_name ORDER BY date) AS run
    FROM daily
)
SELECT store_number, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY store_number ORDER BY min(date)) AS valid_to,
       store_name, count(*) AS sale_days
FROM runs
GROUP BY store_number, store_name, run
"""

STORE_IDENTITY_GROUPS = f"""
WITH RECURSIVE sites AS (
    SELECT DISTINCT store_number, upper(replace(trim(address, ' '), 'ß', 'ss')) AS street,
           upper(replace(trim(city, ' '), 'ß', 'ss')) AS town
    FROM liquor_target
    WHERE store_number IS NOT NULL AND street <> '' AND town <> ''
), stores AS (
    SELECT store_number, sum(coalesce(sale_dollars, 0)::DECIMAL(30, 8)) AS sales
    FROM liquor_target
    WHERE store_number IS NOT NULL
    GROUP BY ALL
), reached(store_number, other) AS (
    SELECT store_number, store_number FROM stores
    UNION
    SELECT reached.store_number, there.store_number
    FROM reached JOIN sites here ON here.store_number = other JOIN sites there USING (street, town)
), members AS (
    SELECT store_number, min(other) AS group_id FROM reached GROUP BY ALL
)
SELECT store_number, group_id, group_size, group_sales
FROM members JOIN (
    SELECT group_id, count(*) AS group_size, {rounded_sum_sql("sales")} AS group_sales
    FROM members JOIN stores USING (store_number)
    GROUP BY ALL
) USING (group_id)
"""

EXACT_DISTINCT_COUNTS = f"""
SELECT year(date)::INT AS yearly, category_name, count(*) AS line_count, count(DISTINCT {KEY}) AS keys,
       count(DISTINCT store_number) AS stores, count(DISTINCT item_number) AS items
FROM liquor_landing
GROUP BY ALL
"""

SORTED_AMOUNTS = """
SELECT year(date)::INT AS yearly, category_name, list(sale_dollars ORDER BY sale_dollars) AS amounts
FROM liquor_target
WHERE sale_dollars IS NOT NULL
GROUP BY ALL
"""

STORE_MONTH_ACTUALS = f"""
SELECT store_number, make_date(2023, month_no, 1) AS sale_month,
       coalesce({rounded_sum_sql("IF(year(date) = 2023 AND month(date) = month_no, sale_dollars, 0)")}, 0) AS actual_sales,
       coalesce({rounded_sum_sql("IF(year(date) = 2022 AND month(date) = month_no, sale_dollars, 0)")}, 0)
           AS sales_year_before
FROM (SELECT store_number, date, sale_dollars, unnest(range(1, 13)) AS month_no FROM liquor_target)
WHERE store_number IS NOT NULL
GROUP BY store_number, month_no
HAVING bool_or(year(date) = 2022)
"""

STORE_CATEGORY_BOTTLES = """
SELECT store_number, category_name, sum(bottles_sold)::BIGINT AS bottles
FROM liquor_target
WHERE store_number IS NOT NULL AND category_name IS NOT NULL AND bottles_sold > 0
GROUP BY ALL
"""

PRODUCT_ROLES = """
WITH counted AS (
    SELECT item_number, item_description AS described, category_name,
           count(item_description) OVER (PARTITION BY item_number, item_description) AS description_uses,
           count(category_name) OVER (PARTITION BY item_number, category_name) AS category_uses
    FROM liquor_target
    WHERE item_number IS NOT NULL
)
SELECT item_number, first(described ORDER BY description_uses DESC, described) AS item_description,
       first(category_name ORDER BY category_uses DESC, category_name) AS known_category,
       CASE WHEN known_category IS NULL THEN 'unlabelled'
            WHEN right(item_number, 1) IN ('0', '5') THEN 'test' ELSE 'train' END AS item_role
FROM counted
GROUP BY item_number
HAVING item_description IS NOT NULL
"""

NEAREST_STORES = rf"""
WITH sold AS (
    SELECT year(date)::INT AS yearly, store_number, store_location, sale_dollars,
           regexp_full_match(store_location, 'POINT\(-?[0-9]+(\.[0-9]+)? -?[0-9]+(\.[0-9]+)?\)') AS is_point,
           TRY_CAST(split_part(store_location[7:-2], ' ', 1) AS DOUBLE) AS longitude,
           TRY_CAST(split_part(store_location[7:-2], ' ', 2) AS DOUBLE) AS latitude
    FROM liquor_target
    WHERE store_number IS NOT NULL AND date IS NOT NULL
), sites AS (
    SELECT yearly, store_number, longitude, latitude
    FROM sold
    WHERE is_point AND abs(longitude) <= 180 AND abs(latitude) <= 90
    GROUP BY yearly, store_number, store_location, longitude, latitude
    QUALIFY row_number() OVER (PARTITION BY yearly, store_number ORDER BY count(*) DESC, store_location) = 1
), stores AS (
    FROM sites NATURAL JOIN (
        SELECT yearly, store_number, coalesce({rounded_sum_sql("sale_dollars")}, 0) AS sales FROM sold GROUP BY ALL
    )
), pairs AS (
    SELECT own.*, other.store_number AS neighbour_number, other.sales AS neighbour_sales,
           round(2 * 6371000 * asin(sqrt(least(1,
               sin(radians(own.latitude - other.latitude) / 2) ^ 2 + cos(radians(own.latitude))
               * cos(radians(other.latitude)) * sin(radians(own.longitude - other.longitude) / 2) ^ 2
           ))))::BIGINT AS distance_m
    FROM stores own JOIN stores other ON own.yearly = other.yearly AND own.store_number <> other.store_number
)
SELECT yearly, store_number,
       row_number() OVER (PARTITION BY yearly, store_number ORDER BY distance_m, neighbour_number)::INT
           AS neighbour_rank,
       longitude, latitude, neighbour_number, distance_m, sales, neighbour_sales
FROM pairs
QUALIFY neighbour_rank <= 3
"""
