"""Mapping of every job with an exact expected result to its reference SQL."""

from marginbook.plans.audits import documents, entries, figures, subledgers
from marginbook.plans.audits import sql as audit_sql
from marginbook.plans.discounts import limits, offsets, pools
from marginbook.plans.discounts import sql as discount_sql
from marginbook.plans.estimates import prices as price_models
from marginbook.plans.estimates import sql as estimate_sql
from marginbook.plans.forecast import checks, close, restatement, run, stages
from marginbook.plans.forecast import sql as forecast_sql
from marginbook.plans.ledger import access, changes, history
from marginbook.plans.ledger import sql as ledger_sql
from marginbook.plans.loading import ingest, migration, work_columns
from marginbook.plans.loading import sql as loading_sql
from marginbook.plans.pricing import lookup, review
from marginbook.plans.pricing import sql as pricing_sql
from marginbook.plans.reports import customers, lines, statements, trends
from marginbook.plans.reports import sql as report_sql
from marginbook.sources import inputs
from marginbook.streaming import corrections, write_back
from marginbook.streaming import lines as line_streams
from marginbook.streaming import prices as price_streams
from marginbook.streaming import sql as stream_sql

REFERENCE_SQL_BY_JOB = {
    lines.profit_report: report_sql.PROFIT_REPORT,
    run.run_forecast: forecast_sql.FORECAST_LEDGER,
    run.build_generic_lines: forecast_sql.GENERIC_LINES,
    run.apply_cross_period: forecast_sql.CROSS_PERIOD_DISCOUNTS,
    checks.check_run_scope: forecast_sql.RUN_SCOPE,
    checks.preview_forecast: forecast_sql.FORECAST_PREVIEW,
    checks.reconcile_ledger: forecast_sql.RECONCILIATION,
    close.resume_period_close: forecast_sql.CLOSE_EFFECT,
    restatement.restate_late_entries: forecast_sql.LATE_ENTRY_CHANGES,
    subledgers.reconcile_subledgers: audit_sql.SUBLEDGER_VARIANCES,
    work_columns.migrate_ledger_work_columns: ledger_sql.FILLED_WORK_COLUMNS,
    stages.load_specialty_rows: forecast_sql.OPEN_SPECIALTY_ROWS,
    stages.restore_revenue: forecast_sql.RESTORED_REVENUE,
    stages.base_revenue: forecast_sql.BASE_REVENUE,
    stages.markup_revenue: forecast_sql.MARKUP_REVENUE,
    stages.two_invoice: forecast_sql.TWO_INVOICE_REVENUE,
    stages.current_discount: forecast_sql.CURRENT_DISCOUNT,
    stages.cross_period_item_discount: forecast_sql.ITEM_POOL_SHARES,
    stages.cross_period_shared_discount: forecast_sql.SHARED_POOL_SHARES,
    stages.discount_totals: forecast_sql.DISCOUNT_TOTALS,
    stages.goods_cost: forecast_sql.GOODS_COST,
    stages.agri_deduction: forecast_sql.AGRI_DEDUCTION,
    stages.allocate_freight: forecast_sql.FREIGHT_SHARES,
    stages.cost_of_sales: forecast_sql.COST_OF_SALES,
    stages.selling_expense: forecast_sql.SELLING_EXPENSE,
    stages.period_fees: forecast_sql.PERIOD_FEES,
    ingest.ingest_source_lines: loading_sql.INGESTED_LINES,
    ingest.normalize_aliases: loading_sql.RENAMED_SOURCE_LINES,
    migration.migrate_staging_ledger: loading_sql.MIGRATED_STAGING,
    migration.add_missing_columns: loading_sql.EXTENDED_LEDGER,
    migration.audit_numeric_text: loading_sql.NUMERIC_TEXT_COUNTS,
    migration.clean_numeric_text: loading_sql.CLEANED_STAGING_TEXT,
    migration.retype_measures: loading_sql.TYPED_STAGING_MEASURES,
    migration.retype_key: loading_sql.TYPED_SOURCE_IDS,
    migration.retype_staging_strict: loading_sql.STRICT_LOAD_OUTCOMES,
    inputs.read_ledger: ledger_sql.FULL_LEDGER,
    access.write_ledger: ledger_sql.FULL_LEDGER,
    access.lookup_lines: ledger_sql.VOIDED_INVOICE_ROWS,
    access.lookup_ledger_lines: ledger_sql.LOOKED_UP_ROWS,
    access.link_source: ledger_sql.SOURCE_LINKS,
    changes.insert_generic_rows: ledger_sql.LEDGER_WITH_INSERTS,
    changes.update_specialty_rows: ledger_sql.REVISED_LEDGER,
    changes.remove_duplicate_postings: ledger_sql.DUPLICATE_POSTINGS,
    history.specialty_revision_history: ledger_sql.REVISION_HISTORY,
    history.refresh_profit_summary: ledger_sql.PROFIT_SUMMARY,
    lookup.item_price_list: pricing_sql.ITEM_PRICE_LIST,
    lookup.pick_price_winner: pricing_sql.SELECTED_PRICES,
    lookup.prior_month_base_price: pricing_sql.PRIOR_MONTH_PRICES,
    lookup.customer_base_price: pricing_sql.ITEM_AND_CUSTOMER_PRICES,
    lookup.base_price_fallback: pricing_sql.FALLBACK_PRICES,
    review.base_price_history: pricing_sql.PRICE_VALIDITY_RANGES,
    review.base_price_recheck: pricing_sql.PRICE_DEVIATIONS,
    review.below_base_price_sales: pricing_sql.SALES_BELOW_BASE,
    review.unit_price_outliers: pricing_sql.PRICE_OUTLIERS,
    offsets.order_offset_totals: discount_sql.ORDER_TOTALS,
    offsets.invoice_item_totals: discount_sql.INVOICE_ITEM_TOTALS,
    offsets.offset_totals: discount_sql.OFFSET_TOTALS,
    offsets.order_invoice_clusters: discount_sql.INVOICE_CLUSTERS,
    pools.discount_pool_balance: discount_sql.POOL_BALANCE,
    pools.discount_lag_triangle: discount_sql.LAG_TRIANGLE,
    pools.discount_accrual: discount_sql.DISCOUNT_ACCRUAL,
    pools.gross_to_net_waterfall: discount_sql.GROSS_TO_NET,
    limits.discount_carry_forward: discount_sql.DISCOUNT_ACCOUNTS,
    limits.capped_discount_allocation: discount_sql.CAPPED_DISCOUNTS,
    lines.publish_report: report_sql.LABELLED_REPORT,
    lines.label_columns: report_sql.LABELLED_LEDGER,
    lines.order_report: report_sql.ROWS_IN_REPORT_ORDER,
    lines.report_loss_lines: report_sql.LOSS_LINES,
    lines.agri_deduction_total: report_sql.DEDUCTION_TOTALS,
    lines.unit_freight: report_sql.ROW_UNIT_FREIGHT,
    lines.base_margin: report_sql.ROW_BASE_MARGIN,
    lines.base_margin_rate: report_sql.ROW_BASE_MARGIN_RATE,
    lines.margin_band: report_sql.ROW_MARGIN_BAND,
    lines.other_expenses: report_sql.ROW_OTHER_EXPENSES,
    lines.sales_profit: report_sql.ROW_SALES_PROFIT,
    lines.profit: report_sql.ROW_PROFIT,
    statements.income_statement: report_sql.INCOME_STATEMENT,
    statements.sales_org_rollup: report_sql.SALES_ORGANISATION,
    statements.margin_band_cube: report_sql.MARGIN_BAND_MIX,
    statements.profit_sensitivity: report_sql.PROFIT_SCENARIOS,
    statements.agri_deduction_statement: report_sql.DEDUCTION_STATEMENT,
    statements.two_invoice_settlement: report_sql.TWO_INVOICE_SETTLEMENT,
    customers.top_bottom_customers: report_sql.TOP_AND_BOTTOM_CUSTOMERS,
    customers.customer_profit_concentration: report_sql.PROFIT_CONCENTRATION,
    customers.price_volume_cost_bridge: report_sql.PROFIT_BRIDGE,
    trends.item_profit_trend: report_sql.ITEM_PROFIT_TREND,
    trends.loss_making_streaks: report_sql.LOSS_STREAKS,
    trends.margin_band_migration: report_sql.BAND_MIGRATION,
    trends.trailing_fee_rates: report_sql.TRAILING_FEE_RATES,
    figures.ledger_footing_check: audit_sql.BROKEN_FOOTINGS,
    figures.ledger_control_totals: audit_sql.CONTROL_TOTALS,
    figures.revenue_cutoff_check: audit_sql.CUTOFF_FAILURES,
    entries.unusable_keys: audit_sql.UNUSABLE_KEYS,
    entries.repeated_discount_pools: audit_sql.DUPLICATE_POOLS,
    entries.compare_staging_with_ledger: audit_sql.STAGING_COMPARISON,
    documents.tax_invoice_audit: audit_sql.TAX_NUMBER_FINDINGS,
    documents.match_returns_to_sales: audit_sql.RETURNS_WITH_SALES,
    documents.correction_chain_roots: audit_sql.CORRECTION_CHAINS,
    price_models.price_elasticity: estimate_sql.PRICE_ELASTICITY,
    line_streams.stream_post_generic_lines: stream_sql.POSTED_LINES,
    line_streams.stream_daily_revenue: stream_sql.DAILY_REVENUE,
    corrections.stream_correction_matching: stream_sql.CORRECTION_PAIRS,
    price_streams.stream_current_price_list: stream_sql.CURRENT_PRICE_LIST,
    write_back.stream_specialty_write_back: stream_sql.REVISED_SPECIALTY_ROWS,
    write_back.stream_discount_reallocation: stream_sql.POOL_SHARES,
}
