"""The line-level profit report: every ledger row with its margin, margin band and profit."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions import measures
from marginbook.functions.money import TOTAL_TYPE, total
from marginbook.operators.joins import is_broadcastable
from marginbook.policy import DEFAULT_POLICY, Policy

PERIOD_CLASS_KEYS = ("period", "product_class")
REPORT_ORDER = ("invoice_date", "item_code")

# Report columns in output order, mapped to the display labels used by finance.
REPORT_LABELS = {
    "period": "会计期间",
    "invoice_date": "开票日期",
    "tax_invoice_no": "金税票号",
    "tax_invoice_date": "金税开票日期",
    "ship_date": "实际出库日期",
    "customer_name": "开票客户",
    "sales_dept": "销售部门",
    "sales_rep": "销售业务员",
    "channel": "销售渠道",
    "channel_rep": "渠道业务员",
    "region_class": "地区分类",
    "province": "省市区",
    "business_format": "业态",
    "product_class": "品种类型",
    "voucher_no": "凭证号",
    "item_code": "物料编码",
    "item_name": "物料名称",
    "item_spec": "规格",
    "qty": "主数量",
    "case_count": "件数",
    "gross_unit_price": "主含税单价",
    "discounted_unit_price": "主含税净价",
    "net_amount": "无税金额合计",
    "net_amount_adj": "跨期票折还原本期销售收入",
    "restored_revenue": "收入还原不含税",
    "gross_amount": "价税合计",
    "offset_amount": "费用冲抵金额",
    "pre_offset_amount": "冲抵前金额",
    "line_discount": "折扣额",
    "pre_offset_ex_tax": "冲抵前金额不含税",
    "unit_base_price": "单位底价",
    "base_amount": "底价金额",
    "base_revenue": "底价收入",
    "base_revenue_adj": "跨期票折还原本期销售收入底价收入调整",
    "base_revenue_total": "底价收入合计",
    "markup_amount": "高开金额",
    "markup_revenue": "高开收入",
    "markup_revenue_adj": "跨期票折还原本期销售收入高开收入调整",
    "markup_revenue_total": "高开收入合计",
    "two_inv_away_revenue": "省外两票制收入",
    "two_inv_away_adj": "省外两票制收入调整",
    "two_inv_away_total": "省外两票制收入合计",
    "two_inv_home_revenue": "川渝两票制收入",
    "two_inv_revenue_total": "两票制收入合计",
    "two_inv_fee_calc": "计算两票制费用",
    "two_inv_fee_final": "最终两票制费用",
    "cur_discount": "当期票折",
    "cur_discount_ex_tax": "当期票折不含税",
    "base_revenue_pre_cross": "冲减非当期折扣前的底价收入",
    "catchup_item": "非当期票折（补当期）品规明细",
    "catchup_shared": "非当期票折（补当期）公摊",
    "catchup_total": "非当期票折（补当期）合计",
    "catchup_ex_tax": "非当期票折（补当期）不含税",
    "cross_item": "非当期票折品规明细",
    "cross_shared": "非当期票折公摊",
    "cross_total": "非当期票折合计",
    "cross_ex_tax": "非当期票折不含税",
    "discount_total": "票折合计",
    "sales_revenue": "销售收入",
    "sales_amount": "销售金额",
    "base_revenue_factored": "底价收入（0.87115口径）",
    "unit_cost": "发出商品贷方单价",
    "goods_cost": "发出商品成本",
    "agri_base": "农产品扣除基数",
    "agri_deduction": "农产品加计扣除",
    "agri_deduction_total": "农产品加计扣除总额",
    "unit_freight": "单位运费",
    "freight_pool": "总运费",
    "freight": "运费",
    "cogs": "主营业务成本",
    "base_margin": "底价毛利额",
    "base_margin_rate": "底价毛利率",
    "margin_band": "底价毛利区间",
    "routine_rate": "例行费用率",
    "routine_fee_subledger": "二级账例行费用（分品规（物料编码））",
    "routine_fee_other": "除二级账例行费用（只算鼻窦炎）",
    "routine_fee_total": "例行费用合计",
    "selling_expense": "销售费用",
    "surtax_rate": "税金及附加率",
    "surtax": "税金及附加",
    "admin_rate": "管理费用率",
    "admin_expense": "管理费用",
    "rnd_rate": "研发费用率",
    "rnd_expense": "研发费用",
    "finance_rate": "财务费用率",
    "finance_expense": "财务费用",
    "other_expenses": "其他费用",
    "sales_profit": "销售利润",
    "profit": "利润",
}


def with_agri_deduction_total(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the ledger-wide agricultural deduction total for each row's period and product class.

    Totals are aggregated and joined because a window would sort each month in a single task. They stay in the
    same lazy plan as the rows, so a view shows current totals. Spark uses their runtime size to broadcast them
    or split the skewed months. A period filter is pushed down to their scan only through a plain equality,
    so the totals for the null period are joined separately.
    """
    totals = _deduction_totals(ledger)
    period_totals = totals.toDF("_period", "_class", "_dated")
    null_period_totals = (
        totals.filter(F.isnull("period")).drop("period").toDF("_class", "_undated")
    )
    same_class = F.equal_null("product_class", "_class")
    return (
        df.join(
            period_totals, (F.col("period") == F.col("_period")) & same_class, "left"
        )
        .drop("_period", "_class")
        .join(null_period_totals, F.isnull("period") & same_class, "left")
        .withColumn("agri_deduction_total", F.coalesce("_dated", "_undated"))
        .drop("_class", "_dated", "_undated")
    )


def _deduction_totals(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(*PERIOD_CLASS_KEYS).agg(
        total("agri_deduction").cast(TOTAL_TYPE).alias("agri_deduction_total")
    )


def with_line_measures(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the report's seven row-level measures."""
    return ledger.withColumns(
        {
            "unit_freight": measures.unit_freight(),
            "base_margin": measures.base_margin().cast(TOTAL_TYPE),
            "base_margin_rate": measures.base_margin_rate(),
            "margin_band": measures.margin_band(policy=policy),
            "other_expenses": measures.other_expenses().cast(TOTAL_TYPE),
            "sales_profit": measures.sales_profit().cast(TOTAL_TYPE),
            "profit": measures.profit().cast(TOTAL_TYPE),
        }
    )


def sort_for_report(df: DataFrame) -> DataFrame:
    """Sort by invoice date, then item code, with nulls first.

    The row id breaks ties, which also lets Spark split a skewed date and item across partitions.
    """
    return df.orderBy(*REPORT_ORDER, "row_id")


def build_line_report(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the sorted 89-column report for all ledger rows, regardless of class or voided status.

    If the planner cannot tell that the totals are broadcastable, the rows are range-partitioned for the sort
    before the join. Spark measures the totals meanwhile, and broadcasting them avoids reshuffling the wide rows.
    Measures are derived after the sort, which reads its input twice and would otherwise have to include them.
    """
    df = (
        ledger
        if is_broadcastable(_deduction_totals(ledger))
        else ledger.repartitionByRange(*REPORT_ORDER, "row_id")
    )
    sorted_df = sort_for_report(with_agri_deduction_total(df, ledger))
    return with_line_measures(sorted_df, policy).select(*REPORT_LABELS)


def with_labels(df: DataFrame, labels: Mapping[str, str] = REPORT_LABELS) -> DataFrame:
    """Select the columns in `labels` that exist in `df`, in mapping order, and rename them to their labels."""
    existing_cols = set(df.columns)
    selected_labels = {
        name: label for name, label in labels.items() if name in existing_cols
    }
    return df.select(*selected_labels).toDF(*selected_labels.values())
