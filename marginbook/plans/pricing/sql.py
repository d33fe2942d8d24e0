"""SQL equivalents of the pricing jobs."""

from marginbook.plans.sql_terms import (
    GENERIC,
    SOURCE_LINES,
    try_cast_id,
    month,
    null_safe_add,
    join_prior_price,
    product,
    is_valid_period,
)

SELECTED_PRICES = """
SELECT grain, period, item_code, customer_id, price_id, price_date, unit_base_price,
    count(*) OVER contest AS candidates, count(DISTINCT unit_base_price) OVER contest AS distinct_prices
FROM (
    SELECT 'item' AS grain, * REPLACE (NULL AS customer_id) FROM base_prices
    UNION ALL
    SELECT 'customer', * FROM base_prices WHERE customer_id IS NOT NULL
)
WHERE period IS NOT NULL AND item_code IS NOT NULL
WINDOW contest AS (PARTITION BY grain, period, item_code, customer_id)
QUALIFY row_number() OVER (contest ORDER BY price_date DESC NULLS LAST, price_id DESC) = 1"""

ITEM_PRICE_LIST = f"""
SELECT period, item_code, price_date, price_id, unit_base_price FROM ({SELECTED_PRICES}) WHERE grain = 'item'"""


def _line_prices_sql(by_customer: str) -> str:
    price_join = join_prior_price(
        "cperiod", "material_code", "cinvoicecustid", by_customer
    )
    return f"(SELECT id, price.* FROM {SOURCE_LINES} {price_join} WHERE drugstype = {GENERIC})"


PRIOR_MONTH_PRICES = f"""
SELECT id,
    CASE WHEN drugstype IS DISTINCT FROM {GENERIC} THEN 'not_generic' WHEN NOT {is_valid_period("cperiod")} THEN 'bad_period'
        WHEN price_id IS NULL THEN 'no_candidate' ELSE 'matched' END AS outcome,
    price_id, unit_base_price
FROM {SOURCE_LINES} LEFT JOIN {_line_prices_sql("by_customer")} USING (id)"""

ITEM_AND_CUSTOMER_PRICES = f"""
SELECT id, by_customer, general.unit_base_price AS item_price, agreed.unit_base_price AS customer_price,
    if(by_customer, customer_price, item_price) AS unit_base_price
FROM {SOURCE_LINES} JOIN {_line_prices_sql("false")} general USING (id) JOIN {_line_prices_sql("true")} agreed USING (id)"""

FALLBACK_PRICES = f"""
SELECT id, p.price_id, p.period AS price_period, p.unit_base_price,
    {month("cperiod")} - {month("p.period")} AS months_back
FROM {SOURCE_LINES}
LEFT JOIN base_prices p ON p.item_code = material_code AND p.unit_base_price IS NOT NULL
    AND {is_valid_period("p.period")} AND p.period < cperiod AND (by_customer IS NOT TRUE OR p.customer_id = cinvoicecustid)
WHERE id IN (SELECT id FROM ({PRIOR_MONTH_PRICES}) WHERE outcome = 'no_candidate')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY p.period DESC, price_date DESC NULLS LAST, price_id DESC) = 1"""

PRICE_VALIDITY_RANGES = f"""
WITH winners AS (
    SELECT *, {month("period")} AS month_no FROM ({SELECTED_PRICES})
    WHERE grain = 'customer' AND {is_valid_period("period")} AND unit_base_price IS NOT NULL
), starts AS (
    SELECT *, (lag(month_no) OVER pair = month_no - 1 AND lag(unit_base_price) OVER pair = unit_base_price)
        IS NOT TRUE AS is_start, lag(unit_base_price) OVER pair AS price_before
    FROM winners WINDOW pair AS (PARTITION BY item_code, customer_id ORDER BY month_no)
), spans AS (
    SELECT *, max(period) FILTER (is_start) OVER (PARTITION BY item_code, customer_id ORDER BY month_no)
        AS first_period
    FROM starts
)
SELECT item_code, customer_id, first_period, max(period) AS last_period, CAST(count(*) AS INTEGER) AS month_count,
    unit_base_price, max(price_before) FILTER (is_start) AS previous_price
FROM spans GROUP BY item_code, customer_id, first_period, unit_base_price"""

PRICE_DEVIATIONS = f"""
SELECT row_id, posted.unit_base_price AS old_price, price.unit_base_price AS new_price,
    {product("qty", "new_price")} AS base_amount,
    {product(product("qty", "new_price"), "0.87115")} AS base_revenue_factored,
    {null_safe_add(product(product("qty", "new_price"), "0.87115"), "-posted.base_revenue_factored")} AS revenue_change
FROM ledger_lines posted JOIN {SOURCE_LINES} ON {try_cast_id("source_id")} = id
{join_prior_price("posted.period", "posted.item_code", "posted.customer_id", "by_customer")}
WHERE product_class = {GENERIC} AND new_price IS NOT NULL AND new_price IS DISTINCT FROM old_price"""

SALES_BELOW_BASE = f"""
SELECT sales_rep, customer_id, item_code, count(*) AS priced_rows, count(lost) AS below_rows,
    sum(lost) AS shortfall, first(row_id ORDER BY lost DESC NULLS LAST, row_id) AS worst_row_id
FROM (
    SELECT *, unit_base_price - discounted_unit_price AS undercut,
        CASE WHEN undercut > 0 THEN {product("undercut", "qty")} END AS lost
    FROM ledger_lines WHERE qty > 0 AND undercut IS NOT NULL
)
GROUP BY sales_rep, customer_id, item_code HAVING below_rows > 0"""


def _median_sql(column: str) -> str:
    sorted_values = f"list({column} ORDER BY {column})"
    return f"({sorted_values}[(count(*) + 1) // 2] + {sorted_values}[count(*) // 2 + 1]) * 0.5"


PRICE_OUTLIERS = f"""
WITH priced AS (
    SELECT row_id, period, item_code, gross_unit_price FROM ledger_lines WHERE gross_unit_price > 0
), medians AS (
    SELECT period, item_code, {_median_sql("gross_unit_price")} AS median_price
    FROM priced GROUP BY period, item_code HAVING count(*) >= 5
), placed AS (
    SELECT *, abs(gross_unit_price - median_price) AS distance FROM priced JOIN medians USING (period, item_code)
), deviations AS (
    SELECT period, item_code, {_median_sql("distance")} AS median_deviation FROM placed GROUP BY period, item_code
)
SELECT * EXCLUDE (distance) FROM placed JOIN deviations USING (period, item_code)
WHERE distance > 5 * median_deviation AND distance > 0.5 * median_price"""
