"""Reference SQL queries that define the expected result of each report."""

from marginbook.operators.report import REPORT_LABELS
from marginbook.plans.sql_terms import (
    BASE_MARGIN,
    HOME_PROVINCES,
    LATEST_MONTH,
    OTHER_EXPENSES,
    PROFIT,
    SALES_PROFIT,
    band,
    month,
    format_period,
    null_safe_add,
    product,
    quotient,
    rate,
    rounded_division,
    sum_or_zero,
    to_scaled_integer,
    is_valid_period,
)
from marginbook.sources.schemas import LEDGER

_REPORT_ORDER = "invoice_date NULLS FIRST, item_code NULLS FIRST, row_id"
_HAS_CUSTOMER_AND_ITEM = "customer_id IS NOT NULL AND item_code IS NOT NULL"

DEDUCTION_TOTALS = """
SELECT row_id, period, product_class,
    (SELECT coalesce(sum(agri_deduction), 0) FROM ledger_lines peer
        WHERE peer.period IS NOT DISTINCT FROM own.period
            AND peer.product_class IS NOT DISTINCT FROM own.product_class) AS agri_deduction_total
FROM ledger_lines own"""

_LINES_WITH_MEASURES = f"""(
    SELECT ledger_lines.*, agri_deduction_total, {null_safe_add(quotient("freight", "qty"))} AS unit_freight,
        {BASE_MARGIN} AS base_margin, {quotient("base_margin", "base_revenue_factored")} AS base_margin_rate,
        {band("base_revenue_factored", "cogs")} AS margin_band,
        {OTHER_EXPENSES} AS other_expenses, {SALES_PROFIT} AS sales_profit, {PROFIT} AS profit
    FROM ledger_lines JOIN ({DEDUCTION_TOTALS}) USING (row_id)
)"""
_LABEL_EXPRS = {name: f'{name} AS "{label}"' for name, label in REPORT_LABELS.items()}

PROFIT_REPORT = f"SELECT {', '.join(REPORT_LABELS)} FROM {_LINES_WITH_MEASURES} ORDER BY {_REPORT_ORDER}"
LABELLED_REPORT = f"SELECT {', '.join(_LABEL_EXPRS.values())} FROM {_LINES_WITH_MEASURES} ORDER BY {_REPORT_ORDER}"
LABELLED_LEDGER = f"SELECT {', '.join(_LABEL_EXPRS[name] for name in LEDGER.names if name in _LABEL_EXPRS)} FROM ledger_lines"
ROWS_IN_REPORT_ORDER = (
    f"SELECT row_id, invoice_date, item_code FROM ledger_lines ORDER BY {_REPORT_ORDER}"
)

ROW_UNIT_FREIGHT = f"SELECT row_id, unit_freight FROM {_LINES_WITH_MEASURES}"
ROW_BASE_MARGIN = f"SELECT row_id, base_margin FROM {_LINES_WITH_MEASURES}"
ROW_BASE_MARGIN_RATE = f"SELECT row_id, base_margin_rate FROM {_LINES_WITH_MEASURES}"
ROW_MARGIN_BAND = f"SELECT row_id, margin_band FROM {_LINES_WITH_MEASURES}"
ROW_OTHER_EXPENSES = f"SELECT row_id, other_expenses FROM {_LINES_WITH_MEASURES}"
ROW_SALES_PROFIT = f"SELECT row_id, sales_profit FROM {_LINES_WITH_MEASURES}"
ROW_PROFIT = f"SELECT row_id, profit FROM {_LINES_WITH_MEASURES}"

LOSS_LINES = f"""
SELECT row_id, row_number() OVER (ORDER BY {_REPORT_ORDER}) AS list_no, invoice_date, item_code, period,
    product_class, customer_name, profit, agri_deduction_total
FROM {_LINES_WITH_MEASURES} WHERE profit < 0"""

INCOME_STATEMENT = f"""
SELECT CAST(2 - grouping(period) - grouping(product_class) AS INTEGER) AS depth, period, product_class,
    count(*) AS line_count, {sum_or_zero("restored_revenue")} AS restored_revenue,
    {sum_or_zero("base_revenue_factored")} AS base_revenue_factored, {sum_or_zero("discount_total")} AS discount_total,
    {sum_or_zero("cogs")} AS cogs, {sum_or_zero("selling_expense")} AS selling_expense,
    {sum_or_zero("other_expenses")} AS other_expenses, {sum_or_zero("base_margin")} AS base_margin,
    {quotient("sum(base_margin)", "sum(base_revenue_factored)")} AS base_margin_rate,
    {sum_or_zero("sales_profit")} AS sales_profit, {sum_or_zero("profit")} AS profit
FROM {_LINES_WITH_MEASURES} GROUP BY ROLLUP (period, product_class)"""

SALES_ORGANISATION = f"""
WITH org AS (
    SELECT period, CAST(3 - bit_count(grouping(region_class, sales_dept, sales_rep)) AS INTEGER) AS depth,
        region_class, sales_dept, sales_rep, {sum_or_zero("restored_revenue")} AS revenue, sum({PROFIT}) AS profit,
        count(DISTINCT customer_id) AS customers
    FROM ledger_lines GROUP BY period, ROLLUP (region_class, sales_dept, sales_rep)
), paths AS (
    SELECT *, [period, region_class, sales_dept, sales_rep][:depth + 1] AS path, path[:depth] AS above FROM org
)
SELECT unit.* EXCLUDE (path, above), {rate("unit.revenue", "parent.revenue")} AS revenue_share,
    CAST(rank() OVER (PARTITION BY unit.period, unit.above ORDER BY unit.profit DESC) AS INTEGER) AS profit_rank
FROM paths unit LEFT JOIN paths parent ON unit.above IS NOT DISTINCT FROM parent.path"""

MARGIN_BAND_MIX = f"""
SELECT *, line_count / sum(line_count) OVER (PARTITION BY rolled_up, product_class, channel, business_format)
    AS line_share
FROM (
    SELECT CAST(grouping(product_class, channel, business_format) AS INTEGER) AS rolled_up,
        product_class, channel, business_format, margin_band, count(*) AS line_count,
        {sum_or_zero("base_revenue_factored")} AS base_revenue_factored, sum(base_margin) AS base_margin
    FROM {_LINES_WITH_MEASURES} GROUP BY margin_band, CUBE (product_class, channel, business_format)
)"""

PROFIT_SCENARIOS = f"""
SELECT scenario, period, product_class, sum(altered) AS profit, sum(altered - booked) AS profit_change,
    count(*) FILTER (altered < 0) AS loss_rows, count(*) FILTER (altered < 0 AND booked >= 0) AS newly_loss_rows
FROM (
    SELECT scenario, period, product_class, {PROFIT} AS booked,
        {null_safe_add("restored_revenue")} * if(scenario IN ('revenue_down', 'combined'), 0.95, 1.00)
        - {null_safe_add("cogs")} * if(scenario IN ('cost_up', 'combined'), 1.10, 1.00)
        - {null_safe_add("selling_expense")} * if(scenario IN ('selling_up', 'combined'), 1.10, 1.00)
        - {OTHER_EXPENSES} AS altered
    FROM (
        SELECT *, unnest(['booked', 'revenue_down', 'cost_up', 'selling_up', 'combined']) AS scenario
        FROM ledger_lines
    )
)
GROUP BY scenario, period, product_class"""

DEDUCTION_STATEMENT = f"""
SELECT period, product_class, product, {sum_or_zero("goods_cost")} AS goods_cost, {sum_or_zero("agri_base")} AS agri_base,
    {sum_or_zero("agri_deduction")} AS agri_deduction, agri_deduction_total,
    {rate(sum_or_zero("agri_deduction"), "agri_deduction_total")} AS share_of_total
FROM {_LINES_WITH_MEASURES} LEFT JOIN (SELECT item_code, product FROM drug_catalog) USING (item_code)
GROUP BY period, product_class, product, agri_deduction_total"""

TWO_INVOICE_SETTLEMENT = f"""
SELECT period, channel_rep,
    {sum_or_zero(f"if(province IN {HOME_PROVINCES}, markup_revenue, 0)")} AS home_revenue,
    {sum_or_zero("markup_revenue")} - home_revenue AS away_revenue, {sum_or_zero("two_inv_away_adj")} AS away_adj,
    home_revenue + away_revenue + away_adj AS revenue_total, {sum_or_zero("two_inv_fee_final")} AS fee_booked,
    {product("revenue_total", "two_invoice_rate")} AS fee_due, fee_due - fee_booked AS fee_gap
FROM ledger_lines LEFT JOIN fee_rates USING (period) GROUP BY period, channel_rep, two_invoice_rate"""

TOP_AND_BOTTOM_CUSTOMERS = f"""
SELECT period, product_class, side,
    CAST(row_number() OVER (
        PARTITION BY period, product_class, side ORDER BY if(side = 'top', -profit, profit), customer_id
    ) AS INTEGER) AS place,
    customer_id, revenue, profit
FROM (
    SELECT period, product_class, customer_id, unnest(['top', 'bottom']) AS side,
        {sum_or_zero("restored_revenue")} AS revenue, sum({PROFIT}) AS profit
    FROM ledger_lines WHERE customer_id IS NOT NULL GROUP BY period, product_class, customer_id
)
QUALIFY place <= 10"""

PROFIT_CONCENTRATION = f"""
WITH customers AS (
    SELECT customer_id, {sum_or_zero("restored_revenue")} AS revenue, sum({PROFIT}) AS profit
    FROM ledger_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
), placed AS (
    SELECT *, row_number() OVER ranking AS place, sum(profit) OVER ranking AS cumulative_profit,
        sum(greatest(profit, 0)) OVER () AS earned
    FROM customers WINDOW ranking AS (ORDER BY profit DESC, customer_id)
)
SELECT * EXCLUDE (earned), {rate("cumulative_profit", "earned")} AS cumulative_share,
    CASE WHEN profit <= 0 THEN 'loss' WHEN cumulative_profit - profit < 0.80 * earned THEN 'A'
        WHEN cumulative_profit - profit < 0.95 * earned THEN 'B' ELSE 'C' END AS tier
FROM placed"""


def _effect(numerator: str) -> str:
    return sum_or_zero(
        f"if(q0 > 0 AND q1 > 0, {rounded_division(numerator, 'q0 * 1000000')} * 0.01, 0)"
    )


def _yearly_totals_sql(amount: str, alias_prefix: str) -> str:
    return ", ".join(
        f"{to_scaled_integer(sum_or_zero(f'if(year_no = {year}, {amount}, 0)'))} AS {alias_prefix}{year}"
        for year in (0, 1)
    )


PROFIT_BRIDGE = f"""
WITH items AS (
    SELECT customer_id, {_yearly_totals_sql("qty", "q")}, {_yearly_totals_sql("restored_revenue", "r")}, {_yearly_totals_sql("cogs", "c")}
    FROM (SELECT *, {month("period")} // 12 - {LATEST_MONTH} // 12 + 1 AS year_no FROM ledger_lines)
    WHERE year_no >= 0 GROUP BY customer_id, item_code
), customers AS (
    SELECT customer_id, CAST(sum(r0 - c0) AS DECIMAL(38, 0)) * 0.00000001 AS gross_profit_before,
        {_effect("(q1 - q0) * (r0 - c0)")} AS volume_effect, {_effect("r1 * q0 - r0 * q1")} AS price_effect,
        {_effect("c0 * q1 - c1 * q0")} AS cost_effect,
        CAST(sum(r1 - c1) AS DECIMAL(38, 0)) * 0.00000001 AS gross_profit_after
    FROM items GROUP BY customer_id
)
SELECT * EXCLUDE (gross_profit_after),
    gross_profit_after - gross_profit_before - volume_effect - price_effect - cost_effect AS other_effect,
    gross_profit_after
FROM customers"""

ITEM_PROFIT_TREND = f"""
WITH booked AS (
    SELECT item_code, province, {month("period")} AS month_no, {PROFIT} AS profit
    FROM ledger_lines WHERE {is_valid_period("period")}
), series AS (
    SELECT item_code, province, month_no, sum(profit) AS profit
    FROM (
        SELECT * FROM booked
        UNION ALL
        SELECT item_code, province, unnest(range(min(month_no), {LATEST_MONTH} + 1)), 0
        FROM booked GROUP BY item_code, province
    )
    GROUP BY item_code, province, month_no
)
SELECT item_code, province, {format_period("month_no")} AS period, profit,
    lag(profit) OVER in_time AS previous_month, lag(profit, 12) OVER in_time AS previous_year,
    sum(profit) OVER (in_time ROWS (month_no % 12) PRECEDING) AS year_to_date,
    sum(profit) OVER (in_time ROWS 11 PRECEDING) AS trailing_12
FROM series WINDOW in_time AS (PARTITION BY item_code, province ORDER BY month_no)"""

LOSS_STREAKS = f"""
WITH losses AS (
    SELECT customer_id, item_code, period, sum({PROFIT}) AS profit,
        {month("period")} - row_number() OVER (PARTITION BY customer_id, item_code ORDER BY period) AS streak
    FROM ledger_lines WHERE {is_valid_period("period")} AND {_HAS_CUSTOMER_AND_ITEM}
    GROUP BY customer_id, item_code, period HAVING profit < 0
)
SELECT customer_id, item_code, min(period) AS first_period, max(period) AS last_period,
    CAST(count(*) AS INTEGER) AS month_count, sum(profit) AS profit,
    max({month("period")}) = {LATEST_MONTH} AS ongoing
FROM losses GROUP BY customer_id, item_code, streak HAVING month_count >= 3"""

BAND_MIGRATION = f"""
WITH quarters AS (
    SELECT customer_id, item_code, {month("period")} // 3 AS quarter_no, sum({BASE_MARGIN}) AS margin,
        {band("sum(base_revenue_factored)", "sum(cogs)")} AS band
    FROM ledger_lines WHERE {is_valid_period("period")} GROUP BY customer_id, item_code, quarter_no
)
SELECT printf('%04d-Q%d', later.quarter_no // 4, later.quarter_no % 4 + 1) AS to_quarter,
    earlier.band AS from_band, later.band AS to_band, count(*) AS pairs,
    sum(later.margin - earlier.margin) AS margin_change
FROM quarters later JOIN quarters earlier USING (customer_id, item_code)
WHERE later.quarter_no = earlier.quarter_no + 1 GROUP BY ALL"""

TRAILING_FEE_RATES = f"""
SELECT target.item_code, target.period, CAST(count(DISTINCT basis.period) AS INTEGER) AS basis_months,
    {sum_or_zero("restored_revenue")} AS basis_revenue,
    {rate(sum_or_zero("routine_fee_total"), "basis_revenue")} AS routine_rate,
    {rate(sum_or_zero("surtax"), "basis_revenue")} AS surtax_rate,
    {rate(sum_or_zero("admin_expense"), "basis_revenue")} AS admin_rate,
    {rate(sum_or_zero("rnd_expense"), "basis_revenue")} AS rnd_rate,
    {rate(sum_or_zero("finance_expense"), "basis_revenue")} AS finance_rate
FROM (
    SELECT DISTINCT item_code, period, {month("period")} AS month_no
    FROM ledger_lines WHERE {is_valid_period("period")} AND item_code IS NOT NULL
) target
LEFT JOIN (SELECT *, {month("period")} AS month_no FROM ledger_lines) basis
    ON basis.item_code = target.item_code AND target.month_no - basis.month_no BETWEEN 1 AND 12
GROUP BY target.item_code, target.period"""
