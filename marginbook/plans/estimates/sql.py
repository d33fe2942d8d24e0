"""Reference SQL queries that compute the exact results used to validate the estimates."""

from marginbook.plans.sql_terms import (
    BASE_MARGIN,
    LATEST_MONTH,
    PROFIT,
    month,
    rate,
    sum_or_zero,
    is_valid_period,
)

PRICE_ELASTICITY = """
SELECT item_code, channel, observations, if(can_fit, slope, NULL) AS elasticity,
    if(can_fit, mean_y - slope * mean_x, NULL) AS intercept, if(can_fit, r * r, NULL) AS r_squared
FROM (
    SELECT item_code, channel, count(*) AS observations, avg(x) AS mean_x, avg(y) AS mean_y,
        covar_pop(y, x) / nullif(var_pop(x), 0) AS slope, corr(y, x) AS r,
        count(*) >= 10 AND count(DISTINCT price) > 1 AND count(DISTINCT qty) > 1 AS can_fit
    FROM (
        SELECT item_code, channel, qty, discounted_unit_price AS price, ln(qty) AS y, ln(price) AS x
        FROM ledger_lines WHERE item_code IS NOT NULL AND qty > 0 AND price > 0
    )
    GROUP BY item_code, channel
)"""

ACTIVE_CUSTOMERS = """
SELECT grouping(period, province) AS rolled_up, period, province, count(*) AS line_count,
    count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_id) AS invoices
FROM ledger_lines GROUP BY CUBE (period, province)"""

SORTED_MARGIN_RATES = f"""
SELECT period, product_class, list_sort(list({rate(BASE_MARGIN, "base_revenue_factored")})) AS rates
FROM ledger_lines WHERE base_revenue_factored <> 0 GROUP BY period, product_class"""

LINES_PER_PAIR = """
SELECT customer_id, item_code, count(*) AS line_count
FROM ledger_lines WHERE customer_id IS NOT NULL AND item_code IS NOT NULL GROUP BY customer_id, item_code"""

MONTHLY_DEMAND = f"""
SELECT customer_id, item_code, period, {sum_or_zero("qty")} AS qty
FROM ledger_lines WHERE {is_valid_period("period")} AND customer_id IS NOT NULL AND item_code IS NOT NULL
GROUP BY customer_id, item_code, period"""

CUSTOMER_FEATURES = f"""
SELECT customer_id, ln(sum(restored_revenue)) AS log_revenue, ln(count(*)) AS log_lines,
    least(greatest({rate(sum_or_zero(PROFIT), "sum(restored_revenue)")}, -1), 1) AS profit_rate,
    least(greatest({rate(sum_or_zero("discount_total"), "sum(restored_revenue)")}, -1), 1) AS discount_rate
FROM ledger_lines WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING sum(restored_revenue) > 0"""

INVOICE_LABELS = f"""
SELECT invoice_id, count(*) FILTER (is_void = 1) > 0 AS voided,
    max({month("period")}) > max(max({month("period")})) OVER () - 6 AS is_test
FROM ledger_lines WHERE {is_valid_period("period")} AND invoice_id IS NOT NULL GROUP BY invoice_id"""

PRICE_ROW_SPLITS = f"""
SELECT row_id,
    CASE WHEN (unit_base_price > 0) IS NOT TRUE THEN 'unpriced'
        WHEN {month("period")} > {LATEST_MONTH} - 3 THEN 'test' ELSE 'train' END AS row_use
FROM ledger_lines WHERE {is_valid_period("period")}"""
