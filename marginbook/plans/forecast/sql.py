"""SQL equivalents of the forecast jobs."""

from marginbook.plans.sql_terms import (
    GENERIC,
    HOME_PROVINCES,
    PROFIT,
    SOURCE_LINES,
    SPECIALTY,
    try_cast_id,
    null_safe_add,
    join_prior_price,
    product,
    quotient,
    sum_or_zero,
    exclude_tax,
    is_valid_period,
)

_IS_OPEN = f"coalesce(period IN (SELECT cperiod FROM source_lines WHERE {is_valid_period('cperiod')}), false)"


def _allocation_sql(relation: str, group_keys: str, pool_expr: str) -> str:
    """Build a subquery that allocates a pool to each `row_id` by quantity. `pool_expr` refers to `relation` as `r`."""
    return f"""(
    WITH pooled AS (
        SELECT row_id, {null_safe_add("qty")} AS qty, row({group_keys}) AS member_of, {pool_expr} AS pool FROM {relation} r
    ), sized AS (
        SELECT *, sum(qty) OVER same AS group_qty, max(row_id) FILTER (qty <> 0) OVER same AS last_row
        FROM pooled WINDOW same AS (PARTITION BY member_of)
    ), rounded AS (
        SELECT *, {null_safe_add(quotient("pool", "group_qty"))} AS per_unit, {product("per_unit", "qty")} AS part FROM sized
    )
    SELECT row_id, pool, per_unit,
        CASE WHEN row_id = last_row AND group_qty <> 0
            THEN part + {null_safe_add("pool")} - sum(part) OVER (PARTITION BY member_of) ELSE part END AS share
    FROM rounded)"""


def _pool_allocation_sql(relation: str, kind: str, scope: str) -> str:
    item_key, item_predicate = (
        (", item_code", "= r.item_code") if scope == "item" else ("", "IS NULL")
    )
    pool_expr = f"""(SELECT sum(amount) FROM discount_pools p WHERE p.kind = '{kind}'
        AND p.period = r.period AND p.customer_id = r.customer_id AND p.item_code {item_predicate})"""
    return f"(SELECT row_id, share AS {kind}_{scope} FROM {_allocation_sql(relation, f'period, customer_id{item_key}', pool_expr)})"


def _current_discount_sql(relation: str) -> str:
    group_keys = "invoice_id, item_code, CASE WHEN invoice_id IS NULL OR item_code IS NULL THEN row_id END"
    return f"""
    SELECT row_id, per_unit AS cur_discount_per_unit, share AS cur_discount,
        {exclude_tax("share")} AS cur_discount_ex_tax,
        {null_safe_add("base_revenue")} - {exclude_tax("share")} AS base_revenue_pre_cross
    FROM {relation} JOIN {_allocation_sql(relation, group_keys, f"sum(offset_amount) OVER (PARTITION BY {group_keys})")} USING (row_id)"""


def _cross_period_discount_sql(relation: str) -> str:
    return f"""
    SELECT row_id,
        cross_item, cross_shared, cross_item + cross_shared AS cross_total,
        {exclude_tax("cross_total")} AS cross_ex_tax,
        catchup_item, catchup_shared, catchup_item + catchup_shared AS catchup_total,
        {exclude_tax("catchup_total")} AS catchup_ex_tax,
        {null_safe_add("cur_discount", "cross_total", "catchup_total")} AS discount_total
    FROM (SELECT row_id, cur_discount FROM {relation})
    JOIN {_pool_allocation_sql(relation, "cross", "item")} USING (row_id)
    JOIN {_pool_allocation_sql(relation, "cross", "shared")} USING (row_id)
    JOIN {_pool_allocation_sql(relation, "catchup", "item")} USING (row_id)
    JOIN {_pool_allocation_sql(relation, "catchup", "shared")} USING (row_id)"""


def _freight_sql(relation: str) -> str:
    pool_expr = """(SELECT sum(coalesce(amount, 0)) FROM freight_bills b
        WHERE b.period = r.period AND b.product_class = r.product_class)"""
    allocations = _allocation_sql(relation, "period, product_class", pool_expr)
    return f"SELECT row_id, pool AS freight_pool, share AS freight FROM {allocations}"


def _cost_of_sales_sql(relation: str) -> str:
    return f"""
    SELECT row_id, unit_cost, {product("qty", "unit_cost")} AS goods_cost,
        {product("goods_cost", "agri_share")} AS agri_base, {product("agri_base", "0.01")} AS agri_deduction,
        freight, {null_safe_add("goods_cost", "-agri_deduction", "freight")} AS cogs
    FROM (SELECT row_id, period, item_code, qty FROM {relation})
    JOIN ({_freight_sql(relation)}) USING (row_id)
    LEFT JOIN (
        SELECT * FROM item_costs QUALIFY cost_id = max(cost_id) OVER (PARTITION BY period, item_code)
    ) USING (period, item_code)"""


def _selling_expense_sql(relation: str) -> str:
    generic_rows = f"(SELECT * FROM {relation} WHERE product_class = {GENERIC})"
    pool_expr = "(SELECT sum(amount) FROM routine_fees f WHERE f.period = r.period AND f.item_code = r.item_code)"
    rate_fee = null_safe_add(product("base_revenue", "drug_catalog.routine_rate"))
    return f"""
    SELECT row_id, share AS routine_fee_subledger, {rate_fee} AS routine_fee_other,
        share + {rate_fee} AS routine_fee_total, share + {rate_fee} + {null_safe_add("two_inv_fee_final")} AS selling_expense
    FROM {generic_rows} JOIN {_allocation_sql(generic_rows, "period, item_code", pool_expr)} USING (row_id)
    LEFT JOIN drug_catalog USING (item_code)
    UNION ALL
    SELECT row_id, routine_fee_subledger, routine_fee_other, routine_fee_total, selling_expense
    FROM {relation} WHERE product_class IS DISTINCT FROM {GENERIC}"""


def _period_fees_sql(relation: str) -> str:
    return f"""
    SELECT row_id,
        surtax_rate, {product("restored_revenue", "surtax_rate")} AS surtax,
        admin_rate, {product("restored_revenue", "admin_rate")} AS admin_expense,
        rnd_rate, {product("restored_revenue", "rnd_rate")} AS rnd_expense,
        finance_rate, {product("restored_revenue", "finance_rate")} AS finance_expense
    FROM (SELECT row_id, period, restored_revenue FROM {relation}) LEFT JOIN fee_rates USING (period)"""


CURRENT_DISCOUNT = _current_discount_sql("ledger_lines")
CROSS_PERIOD_DISCOUNTS = _cross_period_discount_sql("ledger_lines")
FREIGHT_SHARES = _freight_sql("ledger_lines")
COST_OF_SALES = _cost_of_sales_sql("ledger_lines")
SELLING_EXPENSE = _selling_expense_sql("ledger_lines")
PERIOD_FEES = _period_fees_sql("ledger_lines")

ITEM_POOL_SHARES = (
    f"SELECT row_id, cross_item, catchup_item FROM ({CROSS_PERIOD_DISCOUNTS})"
)
SHARED_POOL_SHARES = (
    f"SELECT row_id, cross_shared, catchup_shared FROM ({CROSS_PERIOD_DISCOUNTS})"
)
GOODS_COST = f"SELECT row_id, unit_cost, goods_cost FROM ({COST_OF_SALES})"
AGRI_DEDUCTION = f"SELECT row_id, agri_base, agri_deduction FROM ({COST_OF_SALES})"

OPEN_SPECIALTY_ROWS = (
    f"SELECT * FROM ledger_lines WHERE product_class = {SPECIALTY} AND {_IS_OPEN}"
)

RESTORED_REVENUE = f"""
SELECT row_id, {null_safe_add("net_amount", "net_amount_adj")} AS restored_revenue,
    {null_safe_add("gross_amount", "offset_amount")} AS pre_offset_amount,
    {exclude_tax(null_safe_add("gross_amount", "offset_amount"))} AS pre_offset_ex_tax
FROM ledger_lines"""

BASE_REVENUE = f"""
SELECT row_id, base_amount, {exclude_tax("base_amount")} AS base_revenue,
    {null_safe_add("base_revenue", "base_revenue_adj")} AS base_revenue_total,
    {product("base_amount", "0.87115")} AS base_revenue_factored
FROM (SELECT row_id, base_revenue_adj, {product("qty", "unit_base_price")} AS base_amount FROM ledger_lines)"""

MARKUP_REVENUE = f"""
SELECT row_id, markup_amount, {exclude_tax("markup_amount")} AS markup_revenue,
    {null_safe_add("markup_revenue", "markup_revenue_adj")} AS markup_revenue_total
FROM (
    SELECT row_id, markup_revenue_adj, {null_safe_add("pre_offset_amount")} - base_amount AS markup_amount
    FROM ledger_lines
)"""

TWO_INVOICE_REVENUE = f"""
SELECT row_id,
    CASE WHEN province IN {HOME_PROVINCES} THEN markup_revenue ELSE 0 END AS two_inv_home_revenue,
    CASE WHEN province IN {HOME_PROVINCES} THEN 0 ELSE markup_revenue END AS two_inv_away_revenue,
    {null_safe_add("two_inv_away_revenue", "two_inv_away_adj")} AS two_inv_away_total,
    {null_safe_add("markup_revenue", "two_inv_away_adj")} AS two_inv_revenue_total,
    {product("two_inv_revenue_total", "two_invoice_rate")} AS two_inv_fee_calc,
    two_inv_fee_calc AS two_inv_fee_final
FROM (SELECT row_id, period, province, markup_revenue, two_inv_away_adj FROM ledger_lines)
LEFT JOIN fee_rates USING (period)"""

DISCOUNT_TOTALS = f"""
SELECT row_id, cross_total, {exclude_tax("cross_total")} AS cross_ex_tax,
    catchup_total, {exclude_tax("catchup_total")} AS catchup_ex_tax,
    {null_safe_add("cur_discount", "cross_total", "catchup_total")} AS discount_total
FROM (
    SELECT row_id, cur_discount, {null_safe_add("cross_item", "cross_shared")} AS cross_total,
        {null_safe_add("catchup_item", "catchup_shared")} AS catchup_total
    FROM ledger_lines
)"""

GENERIC_LINES = f"""
SELECT id, cperiod AS period, unit_base_price,
    {null_safe_add("norigmny1", "net_amount_adj")} AS restored_revenue,
    {null_safe_add("ntotalincomemny", "norigsubmny1")} AS pre_offset_amount,
    {exclude_tax("pre_offset_amount")} AS pre_offset_ex_tax,
    {product("nnum", "unit_base_price")} AS base_amount,
    {exclude_tax("base_amount")} AS base_revenue,
    {null_safe_add("base_revenue", "base_revenue_adj")} AS base_revenue_total,
    {product("base_amount", "0.87115")} AS base_revenue_factored,
    pre_offset_amount - base_amount AS markup_amount,
    {exclude_tax("markup_amount")} AS markup_revenue,
    {null_safe_add("markup_revenue", "markup_revenue_adj")} AS markup_revenue_total,
    CASE WHEN area_name2 IN {HOME_PROVINCES} THEN markup_revenue ELSE 0 END AS two_inv_home_revenue,
    CASE WHEN area_name2 IN {HOME_PROVINCES} THEN 0 ELSE markup_revenue END AS two_inv_away_revenue,
    {null_safe_add("markup_revenue", "two_inv_away_adj")} AS two_inv_revenue_total,
    {product("two_inv_revenue_total", "two_invoice_rate")} AS two_inv_fee_final
FROM {SOURCE_LINES}
{join_prior_price("cperiod", "material_code", "cinvoicecustid", "by_customer")}
LEFT JOIN fee_rates ON fee_rates.period = cperiod
WHERE drugstype = {GENERIC} AND {is_valid_period("cperiod")}"""

# In `working`, row_id only determines which row gets the rounding remainder: new lines sort after all stored rows.
FORECAST_LEDGER = f"""
WITH working AS MATERIALIZED (
    SELECT true AS is_new, id AS line_id, id + 100000000000000000000 AS row_id, built.* EXCLUDE (id),
        drugstype AS product_class, cinvoicecustid AS customer_id, material_code AS item_code,
        csaleinvoiceid AS invoice_id, nnum AS qty, norigsubmny1 AS offset_amount
    FROM ({GENERIC_LINES}) built JOIN {SOURCE_LINES} USING (id)
    UNION ALL BY NAME
    SELECT false AS is_new, row_id AS line_id, * FROM ({OPEN_SPECIALTY_ROWS})
), saved AS (
    SELECT is_new, line_id, period, product_class, customer_id, item_code, qty, restored_revenue,
        unit_base_price, base_revenue_factored, d.cur_discount, x.cross_total, x.catchup_total,
        d.cur_discount + x.cross_total + x.catchup_total AS discount_total,
        c.goods_cost, c.agri_deduction, c.freight, c.cogs, s.routine_fee_total, s.selling_expense,
        f.surtax, f.admin_expense, f.rnd_expense, f.finance_expense
    FROM working
    JOIN ({_current_discount_sql("working")}) d USING (row_id)
    JOIN ({_cross_period_discount_sql("working")}) x USING (row_id)
    JOIN ({_cost_of_sales_sql("working")}) c USING (row_id)
    JOIN ({_selling_expense_sql("working")}) s USING (row_id)
    JOIN ({_period_fees_sql("working")}) f USING (row_id)
    UNION ALL
    SELECT false, row_id, period, product_class, customer_id, item_code, qty, restored_revenue,
        unit_base_price, base_revenue_factored, cur_discount, cross_total, catchup_total, discount_total,
        goods_cost, agri_deduction, freight, cogs, routine_fee_total, selling_expense,
        surtax, admin_expense, rnd_expense, finance_expense
    FROM ledger_lines WHERE ({_IS_OPEN} AND product_class IN ({GENERIC}, {SPECIALTY})) IS NOT TRUE
)
SELECT *, {PROFIT} AS profit FROM saved"""

_RESTATED_MEASURES = (
    "restored_revenue",
    "discount_total",
    "cogs",
    "selling_expense",
    "profit",
)
_CHANGE_EXPRS = ", ".join(
    f"{null_safe_add(f'later.{name}')} - {null_safe_add(f'earlier.{name}')} AS {name}_change"
    for name in _RESTATED_MEASURES
)
_DIMENSION_EXPRS = ", ".join(
    f"if(later.profit IS NULL, earlier.{name}, later.{name}) AS {name}"
    for name in ("period", "product_class", "customer_id", "item_code")
)

LATE_ENTRY_CHANGES = f"""
WITH cutoff AS (
    SELECT CAST(max(cperiod) || '-01' AS TIMESTAMP) AS moment FROM source_lines WHERE {is_valid_period("cperiod")}
), timely_lines AS MATERIALIZED (
    SELECT * FROM source_lines WHERE (createtime >= (SELECT epoch(moment) FROM cutoff)) IS NOT TRUE
), timely_pools AS MATERIALIZED (
    SELECT * FROM discount_pools WHERE (booked_at >= (SELECT moment FROM cutoff)) IS NOT TRUE
), paired AS (
    SELECT is_new, line_id,
        CASE WHEN earlier.profit IS NULL THEN 'added' WHEN later.profit IS NULL THEN 'removed'
            ELSE 'restated' END AS change,
        {_DIMENSION_EXPRS}, {_CHANGE_EXPRS}
    FROM (
        WITH source_lines AS (FROM timely_lines), discount_pools AS (FROM timely_pools) FROM ({FORECAST_LEDGER})
    ) earlier
    FULL JOIN ({FORECAST_LEDGER}) later USING (is_new, line_id)
)
SELECT * FROM paired WHERE change <> 'restated' OR {" OR ".join(f"{name}_change <> 0" for name in _RESTATED_MEASURES)}"""


def _period_totals_sql(relation: str) -> str:
    return f"""(SELECT period, product_class, count(*) AS row_count, sum(restored_revenue) AS revenue,
        sum({PROFIT}) AS profit FROM {relation} GROUP BY period, product_class)"""


CLOSE_EFFECT = f"""
SELECT period, product_class,
    {null_safe_add("earlier.row_count")} AS rows_before, {null_safe_add("later.row_count")} AS rows_after,
    {null_safe_add("earlier.revenue")} AS revenue_before, {null_safe_add("later.revenue")} AS revenue_after,
    {null_safe_add("earlier.profit")} AS profit_before, {null_safe_add("later.profit")} AS profit_after
FROM (
    SELECT DISTINCT cperiod AS period, unnest([{GENERIC}, {SPECIALTY}]) AS product_class
    FROM source_lines WHERE {is_valid_period("cperiod")}
)
LEFT JOIN {_period_totals_sql("ledger_lines")} earlier USING (period, product_class)
LEFT JOIN {_period_totals_sql(f"({FORECAST_LEDGER})")} later USING (period, product_class)"""

_PREVIEW_MEASURES = "restored_revenue discount_total cogs selling_expense surtax admin_expense rnd_expense finance_expense"


def _measure_totals_sql(relation: str, value_column: str) -> str:
    sum_exprs = ", ".join(
        f"{sum_or_zero(name)} AS {name}" for name in _PREVIEW_MEASURES.split()
    )
    return f"""UNPIVOT (
        SELECT period, product_class, {sum_exprs}, sum({PROFIT}) AS profit FROM {relation}
        WHERE {_IS_OPEN} AND product_class IN ({GENERIC}, {SPECIALTY}) GROUP BY period, product_class
    ) ON COLUMNS(* EXCLUDE (period, product_class)) INTO NAME figure VALUE {value_column}"""


FORECAST_PREVIEW = f"""
SELECT period, product_class, figure, {null_safe_add("earlier")} AS booked, {null_safe_add("later")} AS forecast,
    forecast - booked AS change
FROM ({_measure_totals_sql("ledger_lines", "earlier")})
FULL JOIN ({_measure_totals_sql(f"({FORECAST_LEDGER})", "later")}) USING (period, product_class, figure)"""

RUN_SCOPE = f"""
SELECT period, product_class, count(row_id) AS ledger_rows,
    count(row_id) FILTER (unit_base_price IS NULL) AS rows_without_base_price,
    count(source_id) - count(DISTINCT source_id) AS repeated_source_ids, count(id) AS source_rows,
    count(id) FILTER (product_class = {GENERIC} AND price_id IS NULL) AS unpriced_lines,
    {_IS_OPEN} AND coalesce(product_class IN ({GENERIC}, {SPECIALTY}), false) AS in_scope
FROM (
    SELECT period, product_class, row_id, unit_base_price, nullif(source_id, '') AS source_id FROM ledger_lines
    UNION ALL BY NAME
    SELECT cperiod AS period, drugstype AS product_class, id, price_id
    FROM {SOURCE_LINES} {join_prior_price("cperiod", "material_code", "cinvoicecustid", "by_customer")}
)
GROUP BY period, product_class"""

RECONCILIATION = f"""
WITH posted AS (
    SELECT *, {try_cast_id("source_id")} AS source_key FROM ledger_lines
    WHERE EXISTS (SELECT 1 FROM source_lines WHERE cperiod IS NOT DISTINCT FROM period)
), compared AS (
    SELECT id, row_id,
        CASE WHEN row_id IS NULL THEN 'missing' WHEN id IS NULL THEN 'extra' ELSE 'different' END AS finding,
        CASE WHEN finding = 'different' THEN concat_ws(',',
            CASE WHEN period IS DISTINCT FROM cperiod THEN 'period' END,
            CASE WHEN product_class IS DISTINCT FROM drugstype THEN 'product_class' END,
            CASE WHEN item_code IS DISTINCT FROM material_code THEN 'item_code' END,
            CASE WHEN qty IS DISTINCT FROM nnum THEN 'qty' END,
            CASE WHEN restored_revenue IS DISTINCT FROM {null_safe_add("norigmny1", "line.net_amount_adj")}
                THEN 'restored_revenue' END
        ) END AS differing
    FROM posted FULL JOIN {SOURCE_LINES} line ON source_key = id
)
SELECT * FROM compared WHERE differing IS DISTINCT FROM ''"""
