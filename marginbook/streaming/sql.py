"""Reference SQL for the streaming jobs' output tables after all input has been processed."""

from marginbook.plans.forecast.sql import CROSS_PERIOD_DISCOUNTS, GENERIC_LINES
from marginbook.plans.ledger.sql import REVISED_LEDGER
from marginbook.plans.sql_terms import (
    PROFIT,
    SOURCE_LINES,
    SPECIALTY,
    ALLOCATED_POOL_KINDS,
    null_safe_add,
    is_valid_period,
)

POSTED_LINES = f"""
SELECT id, period, material_code AS item_code, nnum AS qty, unit_base_price, base_amount, base_revenue_factored
FROM ({GENERIC_LINES}) JOIN {SOURCE_LINES} USING (id)"""

DAILY_REVENUE = f"""
SELECT invoice_date, name_5 AS sales_dept, drugstype AS product_class, count(*) AS line_count,
    sum({null_safe_add("norigmny1", "net_amount_adj")}) AS restored_revenue,
    sum(if(isvoid = 1, {null_safe_add("norigmny1", "net_amount_adj")}, 0)) AS voided_revenue,
    count(*) FILTER (CAST(TIMESTAMP '1970-01-01' + to_seconds(createtime) AS DATE) - invoice_date > 14) AS late_lines
FROM {SOURCE_LINES} GROUP BY invoice_date, name_5, drugstype"""

CORRECTION_PAIRS = f"""
SELECT correction.id AS correction_id, original.id AS original_id,
    CAST(correction.createtime AS BIGINT) - original.createtime AS seconds_apart,
    {null_safe_add("correction.nnum", "original.nnum")} AS net_qty
FROM {SOURCE_LINES} correction JOIN {SOURCE_LINES} original
    ON correction.firstvbillcode = original.vbillcode AND correction.material_code = original.material_code
WHERE correction.vbillcode <> original.vbillcode AND abs(seconds_apart) <= 7776000"""

CURRENT_PRICE_LIST = f"""
SELECT item_code, customer_id, price_id, period, price_date, unit_base_price, count(*) OVER same AS candidates
FROM base_prices WHERE item_code IS NOT NULL AND {is_valid_period("period")}
WINDOW same AS (PARTITION BY item_code, customer_id)
QUALIFY row_number() OVER (same ORDER BY period DESC, price_date DESC NULLS LAST, price_id DESC) = 1"""

REVISED_SPECIALTY_ROWS = f"""
SELECT row_id, revision_id, discount_total, cogs, surtax, admin_expense, rnd_expense, finance_expense,
    {PROFIT} AS profit
FROM ({REVISED_LEDGER}) WHERE product_class = {SPECIALTY}"""

POOL_SHARES = f"""
SELECT row_id, cross_total, catchup_total FROM ({CROSS_PERIOD_DISCOUNTS})
WHERE row_id IN (
    SELECT row_id FROM ledger_lines JOIN discount_pools USING (period, customer_id) WHERE kind IN {ALLOCATED_POOL_KINDS}
)"""
