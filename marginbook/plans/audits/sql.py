"""SQL definitions of the audit job results."""

from marginbook.plans.sql_terms import (
    GENERIC,
    SOURCE_LINES,
    SPECIALTY,
    try_cast_amount,
    try_cast_id,
    month,
    null_safe_add,
    product,
    sum_or_zero,
    is_valid_period,
)
from marginbook.sources.schemas import LEDGER_AMOUNT_COLUMNS

_COMPONENTS = {
    "restored_revenue": "net_amount net_amount_adj",
    "base_revenue_total": "base_revenue base_revenue_adj",
    "markup_revenue_total": "markup_revenue markup_revenue_adj",
    "two_inv_away_total": "two_inv_away_revenue two_inv_away_adj",
    "two_inv_revenue_total": "two_inv_away_total two_inv_home_revenue",
    "cross_total": "cross_item cross_shared",
    "catchup_total": "catchup_item catchup_shared",
    "discount_total": "cur_discount cross_total catchup_total",
    "cogs": "goods_cost -agri_deduction freight",
    "routine_fee_total": "routine_fee_subledger routine_fee_other",
}

BROKEN_FOOTINGS = " UNION ALL ".join(f"""
    SELECT row_id, '{name}' AS column_name, {name} AS stored_value, {null_safe_add(*components.split())} AS expected_value,
        {null_safe_add(name)} - expected_value AS gap
    FROM ledger_lines WHERE gap <> 0""" for name, components in _COMPONENTS.items())

CONTROL_TOTALS = " UNION ALL ".join(
    f"""
    SELECT period, product_class, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_values, count(*) FILTER ({name} = 0) AS zero_values,
        count(*) FILTER ({name} < 0) AS negative_values,
        min({name}) AS min_value, max({name}) AS max_value, sum({name}) AS total
    FROM ledger_lines GROUP BY period, product_class"""
    for name in LEDGER_AMOUNT_COLUMNS
)

CUTOFF_FAILURES = " UNION ALL ".join(
    f"""
    SELECT period, '{name}' AS date_column,
        CAST(year({name}) * 12 + month({name}) - 1 - {month("period")} AS INTEGER) AS month_gap,
        count(*) AS line_count, count(DISTINCT invoice_id) AS invoices, {sum_or_zero("restored_revenue")} AS revenue
    FROM ledger_lines WHERE {is_valid_period("period")} AND month_gap IS DISTINCT FROM 0 GROUP BY period, month_gap"""
    for name in ("invoice_date", "ship_date", "tax_invoice_date")
)

TAX_NUMBER_FINDINGS = """
WITH used AS (
    SELECT TRY_CAST(tax_invoice_no AS BIGINT) AS used_no, count(DISTINCT invoice_id) AS invoices,
        lead(used_no) OVER (ORDER BY used_no) AS next_no
    FROM ledger_lines WHERE regexp_full_match(tax_invoice_no, '[0-9]{1,18}') GROUP BY used_no
)
SELECT 'gap' AS finding, used_no + 1 AS first_no, next_no - 1 AS last_no, next_no - used_no - 1 AS how_many
FROM used WHERE how_many > 0
UNION ALL
SELECT 'reused', used_no, used_no, invoices FROM used WHERE invoices > 1"""

RETURNS_WITH_SALES = f"""
SELECT back.row_id, sale.row_id AS sale_row_id,
    CAST(back.invoice_date - sale.invoice_date AS INTEGER) AS days_since_sale,
    {product("back.discounted_unit_price - sale.discounted_unit_price", "abs(back.qty)")} AS excess_refund
FROM ledger_lines back
LEFT JOIN ledger_lines sale ON sale.qty > 0 AND sale.customer_id = back.customer_id
    AND sale.item_code = back.item_code AND sale.invoice_date <= back.invoice_date
WHERE back.qty < 0
QUALIFY row_number() OVER (PARTITION BY back.row_id ORDER BY sale.invoice_date DESC, sale.row_id DESC) = 1"""

CORRECTION_CHAINS = f"""
WITH RECURSIVE documents AS (
    SELECT vbillcode AS doc_no, {sum_or_zero("norigmny1")} AS net_amount,
        min(firstvbillcode) FILTER (
            firstvbillcode <> vbillcode AND firstvbillcode IN (SELECT vbillcode FROM source_lines)
        ) AS parent
    FROM {SOURCE_LINES} WHERE vbillcode IS NOT NULL GROUP BY vbillcode
), chains AS (
    SELECT doc_no, doc_no AS root_doc_no, 0 AS depth FROM documents WHERE parent IS NULL
    UNION ALL
    SELECT documents.doc_no, root_doc_no, depth + 1 FROM chains JOIN documents ON parent = chains.doc_no
)
SELECT doc_no, root_doc_no, depth, net_amount,
    sum(net_amount) FILTER (root_doc_no IS NOT NULL) OVER (PARTITION BY root_doc_no) AS chain_net_amount
FROM documents LEFT JOIN chains USING (doc_no)"""

UNUSABLE_KEYS = f"""
WITH cells AS (
    SELECT 'period' AS column_name, period AS value, replace(trim(period, ' '), '/', '-') AS tidied,
        {is_valid_period("tidied")} AS is_usable, restored_revenue FROM ledger_lines
    UNION ALL
    SELECT 'product_class', product_class, trim(product_class, ' ') AS tidied,
        tidied IN ({GENERIC}, {SPECIALTY}), restored_revenue FROM ledger_lines
    UNION ALL
    SELECT 'item_code', item_code, upper(trim(item_code, ' ')) AS tidied,
        tidied IN (SELECT item_code FROM drug_catalog), restored_revenue FROM ledger_lines
)
SELECT column_name, value, if(is_usable, tidied, NULL) AS repaired, count(*) AS line_count,
    {sum_or_zero("restored_revenue")} AS revenue
FROM cells WHERE (repaired = value) IS NOT TRUE GROUP BY column_name, value, repaired"""

DUPLICATE_POOLS = """
SELECT pool_id, min(pool_id) OVER alike AS first_pool_id, count(*) OVER alike AS times_entered,
    period, customer_id, item_code, kind, earned_period, amount
FROM discount_pools WHERE amount <> 0
WINDOW alike AS (PARTITION BY period, customer_id, item_code, kind, earned_period, amount)
QUALIFY pool_id > first_pool_id"""

_STAGING_COLUMN_MAP = {
    "qty": "nnum",
    "net_amount": "norigmny1",
    "gross_amount": "ntotalincomemny",
    "offset_amount": "norigsubmny1",
    "unit_base_price": "unitbaseprice",
    "base_amount": "minimumpriceamount",
}
_STAGING_DIFFS = ", ".join(
    f"{null_safe_add(try_cast_amount(staging_column), f'-{name}')} AS {name}"
    for name, staging_column in _STAGING_COLUMN_MAP.items()
)

STAGING_COMPARISON = f"""
WITH latest AS (
    SELECT *, {try_cast_id("source_id")} AS source_key FROM ledger_lines
    QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY create_time DESC NULLS LAST, row_id DESC) = 1
), gaps AS (
    SELECT cperiod, row_id, {_STAGING_DIFFS} FROM staging_lines LEFT JOIN latest ON source_key = {try_cast_id("srcid")}
)
SELECT cperiod AS period, column_name, count(*) AS staged_rows, count(row_id) AS posted_rows,
    count(row_id) FILTER (gap <> 0) AS differing_rows, {sum_or_zero("if(row_id IS NULL, 0, gap)")} AS net_gap
FROM (UNPIVOT gaps ON {", ".join(_STAGING_COLUMN_MAP)} INTO NAME column_name VALUE gap) GROUP BY cperiod, column_name"""

SAMPLING_WEIGHTS = """
SELECT list((row_id, abs(gross_amount)) ORDER BY row_id) AS weights, sum(abs(gross_amount)) AS period_weight
FROM ledger_lines WHERE gross_amount <> 0 GROUP BY period"""


def _variance_sql(
    column: str, keys: str, subledger_source: str, ledger_source: str = "ledger_lines"
) -> str:
    key_projection = ", ".join(
        key if key in keys else f"CAST(NULL AS VARCHAR) AS {key}"
        for key in ("period", "product_class", "customer_id", "item_code")
    )
    return f"""
    SELECT '{column}' AS column_name, {key_projection}, count(*) FILTER (is_entry) AS entry_count,
        count(*) FILTER (NOT is_entry) AS line_count, {sum_or_zero("amount")} AS entered, {sum_or_zero(column)} AS posted,
        entered - posted AS gap
    FROM (
        SELECT {keys}, amount, true AS is_entry FROM {subledger_source}
        UNION ALL BY NAME SELECT {keys}, {column}, false AS is_entry FROM {ledger_source}
    ) GROUP BY {keys} HAVING gap <> 0"""


def _pool_variance_sql(kind: str) -> str:
    pools = f"discount_pools WHERE kind = '{kind}' AND item_code IS"
    return f"""{_variance_sql(f"{kind}_item", "period, customer_id, item_code", f"{pools} NOT NULL")}
    UNION ALL {_variance_sql(f"{kind}_shared", "period, customer_id", f"{pools} NULL")}"""


_GENERIC_ROWS = f"ledger_lines WHERE product_class = {GENERIC}"

SUBLEDGER_VARIANCES = f"""
{_variance_sql("freight", "period, product_class", "freight_bills")}
UNION ALL {_variance_sql("routine_fee_subledger", "period, item_code", "routine_fees", _GENERIC_ROWS)}
UNION ALL {_pool_variance_sql("cross")} UNION ALL {_pool_variance_sql("catchup")}"""
