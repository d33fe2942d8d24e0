"""SQL definitions of the discount job results."""

from marginbook.plans.sql_terms import (
    ALLOCATED_POOL_KINDS,
    month,
    format_period,
    null_safe_add,
    rate,
    sum_or_zero,
)

ORDER_TOTALS = f"""
SELECT order_no, {sum_or_zero("offset_amount")} AS order_offset, {sum_or_zero("qty")} AS order_qty
FROM ledger_lines WHERE order_no IS NOT NULL GROUP BY order_no"""

INVOICE_ITEM_TOTALS = f"""
SELECT invoice_id, item_code, {sum_or_zero("offset_amount")} AS invoice_item_offset, {sum_or_zero("qty")} AS invoice_item_qty
FROM ledger_lines WHERE invoice_id IS NOT NULL AND item_code IS NOT NULL GROUP BY invoice_id, item_code"""

OFFSET_TOTALS = f"""
SELECT row_id, order_offset, order_qty, invoice_item_offset, invoice_item_qty
FROM ledger_lines
LEFT JOIN ({ORDER_TOTALS}) USING (order_no) LEFT JOIN ({INVOICE_ITEM_TOTALS}) USING (invoice_id, item_code)"""

INVOICE_CLUSTERS = f"""
WITH RECURSIVE orders AS (
    SELECT DISTINCT invoice_id, order_no FROM ledger_lines WHERE invoice_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.invoice_id AS here, b.invoice_id AS there FROM orders a JOIN orders b USING (order_no)
), reach AS (
    SELECT invoice_id, invoice_id AS here FROM orders
    UNION
    SELECT invoice_id, there FROM reach JOIN links USING (here)
), members AS (
    SELECT invoice_id, min(here) AS cluster_id FROM reach GROUP BY invoice_id
)
SELECT * FROM members JOIN (
    SELECT cluster_id, count(DISTINCT invoice_id) AS invoice_count, count(DISTINCT order_no) AS order_count,
        {sum_or_zero("offset_amount")} AS cluster_offset, {sum_or_zero("qty")} AS cluster_qty
    FROM ledger_lines JOIN members USING (invoice_id) GROUP BY cluster_id
) USING (cluster_id)"""

POOL_BALANCE = f"""
SELECT p.*, count(row_id) AS line_count, {sum_or_zero("qty")} AS total_qty,
    CASE WHEN (kind IN {ALLOCATED_POOL_KINDS}) IS NOT TRUE THEN 'unknown_kind' WHEN line_count = 0 THEN 'no_lines'
        WHEN total_qty = 0 THEN 'zero_qty' ELSE 'spread' END AS outcome,
    if(outcome = 'spread', pool_amount, 0) AS allocated, pool_amount - allocated AS unallocated
FROM (SELECT period, customer_id, item_code, kind, {sum_or_zero("amount")} AS pool_amount FROM discount_pools GROUP BY ALL) p
LEFT JOIN ledger_lines l
    ON l.period = p.period AND l.customer_id = p.customer_id AND (p.item_code IS NULL OR l.item_code = p.item_code)
GROUP BY p.period, p.customer_id, p.item_code, kind, pool_amount"""


def _lag_triangle_sql(pools_table: str) -> str:
    return f"""
WITH used AS (
    SELECT earned_period, amount, {month("earned_period")} AS earned, {month("period")} AS borne
    FROM {pools_table} WHERE borne >= earned
), cells AS (
    SELECT DISTINCT earned_period, unnest(range((SELECT max(borne) FROM used) - earned + 1)) AS lag_months FROM used
), booked AS (
    SELECT cells.earned_period, CAST(lag_months AS INTEGER) AS lag_months, {sum_or_zero("amount")} AS amount
    FROM cells LEFT JOIN used ON used.earned_period = cells.earned_period AND borne - earned = lag_months
    GROUP BY ALL
), sales AS (
    SELECT period AS earned_period, sum(gross_amount) AS sold FROM ledger_lines GROUP BY period
)
SELECT booked.*, sum(amount) OVER (PARTITION BY earned_period ORDER BY lag_months) AS cumulative_amount,
    {null_safe_add("sold")} AS gross_sales, {rate("cumulative_amount", "sold")} AS cumulative_rate
FROM booked LEFT JOIN sales USING (earned_period)"""


LAG_TRIANGLE = _lag_triangle_sql("discount_pools")

DISCOUNT_ACCRUAL = f"""
WITH entries AS (
    FROM discount_pools UNION ALL BY NAME SELECT period, period AS earned_period FROM ledger_lines
), triangle AS ({_lag_triangle_sql("entries")}), lags AS (
    SELECT lag_months, {rate("sum(amount)", "sum(gross_sales)")} AS usual_rate
    FROM triangle WHERE gross_sales > 0 GROUP BY lag_months
), latest AS (
    SELECT earned_period, lag_months AS age_months, gross_sales, cumulative_amount AS booked
    FROM triangle QUALIFY lag_months = max(lag_months) OVER (PARTITION BY earned_period)
), expected AS (
    SELECT *, (SELECT {sum_or_zero("usual_rate")} FROM lags WHERE lag_months > age_months) AS pending_rate FROM latest
)
SELECT *, greatest(gross_sales, 0) * pending_rate AS accrual FROM expected"""

GROSS_TO_NET = f"""
WITH invoices AS (
    SELECT customer_id, period, sum(line_discount) AS rebate, sum(offset_amount) AS netted, sum(gross_amount) AS gross
    FROM ledger_lines GROUP BY ALL
), pools AS (
    SELECT customer_id, earned_period AS period,
        sum(amount) FILTER (kind = 'cross') AS crossed, sum(amount) FILTER (kind = 'catchup') AS caught_up
    FROM discount_pools WHERE kind IN {ALLOCATED_POOL_KINDS} GROUP BY customer_id, earned_period
)
SELECT customer_id, period, {null_safe_add("rebate", "netted", "gross")} AS list_value, {null_safe_add("rebate")} AS line_discount,
    {null_safe_add("netted")} AS offset_amount, {null_safe_add("gross")} AS invoiced,
    {null_safe_add("crossed")} AS cross_pools, {null_safe_add("caught_up")} AS catchup_pools,
    invoiced - cross_pools - catchup_pools AS pocket_amount, {rate("pocket_amount", "list_value")} AS pocket_rate
FROM invoices FULL JOIN pools USING (customer_id, period)
WHERE customer_id IS NOT NULL AND period IS NOT NULL"""

DISCOUNT_ACCOUNTS = f"""
WITH RECURSIVE grants AS (
    SELECT customer_id, {month("period")} AS month_no, sum(amount) AS amount
    FROM discount_pools WHERE kind IN {ALLOCATED_POOL_KINDS} AND customer_id IS NOT NULL GROUP BY ALL
), sales AS (
    SELECT customer_id, {month("period")} AS month_no, greatest(sum(gross_amount), 0) AS sold
    FROM ledger_lines GROUP BY ALL
), accounts AS (
    SELECT customer_id, min(month_no) - 1 AS month_no, CAST(NULL AS DECIMAL(38, 8)) AS opening,
        opening AS granted, opening AS capacity, CAST(0 AS DECIMAL(38, 8)) AS closing
    FROM grants GROUP BY customer_id
    UNION ALL
    SELECT customer_id, month_no, closing, {null_safe_add("amount")}, {null_safe_add("sold")},
        {null_safe_add("closing", "amount")} - least(greatest({null_safe_add("closing", "amount")}, 0), {null_safe_add("sold")})
    FROM (SELECT customer_id, month_no + 1 AS month_no, closing FROM accounts)
    LEFT JOIN grants USING (customer_id, month_no) LEFT JOIN sales USING (customer_id, month_no)
    WHERE month_no <= (
        SELECT max({month("period")}) FROM (SELECT period FROM ledger_lines UNION SELECT period FROM discount_pools)
    )
)
SELECT customer_id, {format_period("month_no")} AS period, opening, granted, capacity,
    opening + granted - closing AS applied, closing
FROM accounts WHERE opening IS NOT NULL"""

# A line is capped if the pool can cover all lines at the per-unit discount at which that line reaches its cap.
CAPPED_DISCOUNTS = f"""
WITH sales AS (
    SELECT row_id, period, customer_id, qty, gross_amount, pool, {rate("gross_amount", "qty")} AS price
    FROM ledger_lines JOIN (
        SELECT period, customer_id, sum(amount) AS pool
        FROM discount_pools WHERE item_code IS NULL AND kind IN {ALLOCATED_POOL_KINDS} GROUP BY ALL
    ) USING (period, customer_id)
    WHERE pool > 0 AND qty > 0 AND gross_amount > 0
), judged AS (
    SELECT *, sum(gross_amount) OVER (same ORDER BY price)
        + price * (sum(qty) OVER same - sum(qty) OVER (same ORDER BY price)) <= pool AS is_full
    FROM sales WINDOW same AS (PARTITION BY period, customer_id)
), rest AS (
    SELECT *, pool - sum(if(is_full, gross_amount, 0)) OVER same AS open_amount,
        sum(if(is_full, 0, qty)) OVER same AS open_qty, pool - sum(gross_amount) OVER same AS excess
    FROM judged WINDOW same AS (PARTITION BY period, customer_id)
)
SELECT row_id, if(is_full, CAST(gross_amount AS DOUBLE), qty * {rate("open_amount", "open_qty")}) AS discount,
    greatest(excess, 0) AS unallocated
FROM rest"""
