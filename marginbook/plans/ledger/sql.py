"""SQL equivalents of the ledger jobs."""

from marginbook.plans.discounts.sql import OFFSET_TOTALS
from marginbook.plans.forecast.sql import CURRENT_DISCOUNT
from marginbook.plans.sql_terms import (
    GENERIC,
    PROFIT,
    SOURCE_LINES,
    SPECIALTY,
    try_cast_id,
)

_REVISED_COLUMNS = (
    "discount_total",
    "cogs",
    "surtax",
    "admin_expense",
    "rnd_expense",
    "finance_expense",
)

FULL_LEDGER = "SELECT * FROM ledger_lines"

VOIDED_INVOICE_ROWS = """
SELECT * FROM ledger_lines
WHERE invoice_id <> '' AND invoice_id IN (SELECT csaleinvoiceid FROM source_lines WHERE isvoid = 1)"""

LOOKED_UP_ROWS = f"""
SELECT looked_up_by, row_id, source_id, invoice_id, item_code, period, product_class, qty, restored_revenue
FROM (
    SELECT 'source_id' AS looked_up_by, * FROM ledger_lines
    WHERE source_id <> '' AND source_id IN (SELECT srcid FROM staging_lines)
    UNION ALL
    SELECT 'invoice_id', * FROM ({VOIDED_INVOICE_ROWS})
    UNION ALL
    SELECT 'item_code', * FROM ledger_lines
    WHERE item_code <> '' AND item_code IN (SELECT item_code FROM drug_catalog WHERE routine_rate IS NOT NULL)
)"""

SOURCE_LINKS = f"""
SELECT row_id, source_key,
    CASE WHEN coalesce(source_id, '') = '' THEN 'blank' WHEN source_key IS NULL THEN 'invalid'
        WHEN id IS NULL THEN 'unmatched' ELSE 'linked' END AS link_status,
    fapiaoqijian AS invoice_period, area_class2 AS dept_region,
    vbillcode AS doc_no, firstvbillcode AS origin_doc_no
FROM (SELECT row_id, source_id, {try_cast_id("source_id")} AS source_key FROM ledger_lines)
LEFT JOIN {SOURCE_LINES} ON source_key = id"""

LEDGER_WITH_INSERTS = f"""
SELECT false AS is_new, row_id AS line_id, period, product_class, customer_id, item_code, qty, net_amount
FROM ledger_lines
UNION ALL
SELECT true, id, cperiod, drugstype, cinvoicecustid, material_code, nnum, norigmny1
FROM {SOURCE_LINES}
WHERE drugstype = {GENERIC} AND NOT EXISTS (SELECT 1 FROM ledger_lines WHERE {try_cast_id("source_id")} = id)"""

REVISED_LEDGER = f"""
WITH newest AS (
    SELECT * FROM ledger_revisions
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
), merged AS (
    SELECT held.row_id, revision_id, product_class, restored_revenue, held.selling_expense,
        {", ".join(f"if(revision_id IS NULL, held.{name}, newest.{name}) AS {name}" for name in _REVISED_COLUMNS)}
    FROM ledger_lines held LEFT JOIN newest ON held.row_id = newest.row_id AND product_class = {SPECIALTY}
)
SELECT row_id, revision_id, product_class, restored_revenue, discount_total, cogs, selling_expense,
    surtax, admin_expense, rnd_expense, finance_expense
FROM merged"""

DUPLICATE_POSTINGS = f"""
SELECT row_id, source_key, first(row_id) OVER line AS kept_row_id, period, restored_revenue,
    qty IS NOT DISTINCT FROM first(qty) OVER line
        AND restored_revenue IS NOT DISTINCT FROM first(restored_revenue) OVER line AS same_figures
FROM (SELECT *, {try_cast_id("source_id")} AS source_key FROM ledger_lines)
WHERE source_key IS NOT NULL
WINDOW line AS (PARTITION BY source_key ORDER BY create_time DESC NULLS LAST, row_id DESC)
QUALIFY row_id <> kept_row_id"""

REVISION_HISTORY = f"""
WITH versions AS (
    SELECT row_id, NULL AS revision_id, NULL AS valid_from, {", ".join(_REVISED_COLUMNS)}
    FROM ledger_lines WHERE product_class = {SPECIALTY}
    UNION ALL
    SELECT row_id, revision_id, revised_at, {", ".join(_REVISED_COLUMNS)}
    FROM ledger_revisions
    WHERE revised_at IS NOT NULL AND row_id IN (SELECT row_id FROM ledger_lines WHERE product_class = {SPECIALTY})
    QUALIFY row_number() OVER (PARTITION BY row_id, revised_at ORDER BY revision_id DESC) = 1
)
SELECT row_id, CAST(row_number() OVER in_time - 1 AS INTEGER) AS version_no, revision_id, valid_from,
    lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current, {", ".join(_REVISED_COLUMNS)}
FROM versions WINDOW in_time AS (PARTITION BY row_id ORDER BY valid_from NULLS FIRST)"""

PROFIT_SUMMARY = f"""
SELECT period, customer_id, count(*) AS line_count, count(revision_id) AS revised_rows,
    sum({PROFIT}) AS profit_before, sum(revised_profit) AS profit_after
FROM ledger_lines
JOIN (SELECT row_id, revision_id, {PROFIT} AS revised_profit FROM ({REVISED_LEDGER})) USING (row_id)
GROUP BY period, customer_id"""


def _pool_amount_and_qty_sql(
    prefix: str, kind: str, pool_predicate: str, ledger_predicate: str
) -> str:
    join_condition = "o.period = r.period AND o.customer_id = r.customer_id"
    pools = f"discount_pools o WHERE kind = '{kind}' AND {join_condition} AND {pool_predicate}"
    return f"""
    (SELECT CAST(sum(coalesce(amount, 0)) AS VARCHAR) FROM {pools}) AS {prefix}_amount,
    CASE WHEN EXISTS (FROM {pools}) THEN
        (SELECT CAST(sum(coalesce(o.qty, 0)) AS VARCHAR) FROM ledger_lines o WHERE {join_condition} AND {ledger_predicate})
    END AS {prefix}_qty"""


_SAME_ITEM = "o.item_code = r.item_code"

FILLED_WORK_COLUMNS = f"""
SELECT row_id, invoice_period, dept_region, doc_no, origin_doc_no, product, CAST(NULL AS VARCHAR) AS item_id,
    CAST(NULL AS DECIMAL(24, 8)) AS cross_discount_sales, CAST(NULL AS INTEGER) AS order_seq,
    order_offset, order_qty, invoice_item_offset, invoice_item_qty, cur_discount_per_unit,
    {_pool_amount_and_qty_sql("cross_pool", "cross", _SAME_ITEM, _SAME_ITEM)},
    {_pool_amount_and_qty_sql("cross_shared_pool", "cross", "o.item_code IS NULL", "true")},
    {_pool_amount_and_qty_sql("catchup_pool", "catchup", _SAME_ITEM, _SAME_ITEM)},
    {_pool_amount_and_qty_sql("catchup_shared_pool", "catchup", "o.item_code IS NULL", "true")}
FROM ledger_lines r
JOIN ({SOURCE_LINKS}) USING (row_id) JOIN ({OFFSET_TOTALS}) USING (row_id) JOIN ({CURRENT_DISCOUNT}) USING (row_id)
LEFT JOIN drug_catalog ON drug_catalog.item_code = r.item_code"""
