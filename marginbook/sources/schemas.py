"""Input table schemas and the columns added by migrations."""

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = DecimalType(24, 8)
ID = LongType()
INTEGER = IntegerType()
FLAG = ByteType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(*column_groups: tuple[DataType, str]) -> StructType:
    """Build a schema of nullable fields from (data type, space-separated column names) pairs."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in column_groups
            for name in names.split()
        ]
    )


LEDGER = build_schema(
    (ID, "row_id"),
    (TEXT, "source_id invoice_id order_no customer_id period"),
    (DATE, "invoice_date"),
    (TEXT, "tax_invoice_no"),
    (DATE, "tax_invoice_date ship_date"),
    (
        TEXT,
        "customer_name sales_dept sales_rep channel channel_rep region_class province business_format",
    ),
    (TEXT, "product_class voucher_no item_code item_name item_spec"),
    (
        NUMBER,
        "qty case_count gross_unit_price discounted_unit_price net_amount net_amount_adj",
    ),
    (
        NUMBER,
        "restored_revenue gross_amount offset_amount pre_offset_amount line_discount pre_offset_ex_tax",
    ),
    (
        NUMBER,
        "unit_base_price base_amount base_revenue base_revenue_adj base_revenue_total",
    ),
    (NUMBER, "markup_amount markup_revenue markup_revenue_adj markup_revenue_total"),
    (
        NUMBER,
        "two_inv_away_revenue two_inv_away_adj two_inv_away_total two_inv_home_revenue",
    ),
    (NUMBER, "two_inv_revenue_total two_inv_fee_calc two_inv_fee_final"),
    (NUMBER, "cur_discount cur_discount_ex_tax base_revenue_pre_cross"),
    (NUMBER, "catchup_item catchup_shared catchup_total catchup_ex_tax"),
    (NUMBER, "cross_item cross_shared cross_total cross_ex_tax discount_total"),
    (NUMBER, "sales_revenue sales_amount base_revenue_factored"),
    (NUMBER, "unit_cost goods_cost agri_base agri_deduction freight_pool freight cogs"),
    (
        NUMBER,
        "routine_rate routine_fee_subledger routine_fee_other routine_fee_total selling_expense",
    ),
    (
        NUMBER,
        "surtax_rate surtax admin_rate admin_expense rnd_rate rnd_expense finance_rate finance_expense",
    ),
    (INTEGER, "create_time"),
    (FLAG, "is_void"),
)
LEDGER_AMOUNT_COLUMNS = tuple(
    field.name for field in LEDGER if field.dataType == NUMBER
)

SOURCE_LINES = build_schema(
    (ID, "id"),
    (TEXT, "cperiod fapiaoqijian"),
    (DATE, "invoice_date"),
    (
        TEXT,
        "csaleinvoiceid orderno vbillcode firstvbillcode cinvoicecustid vdef__1 vdef__2 vdef__3 vdef__5",
    ),
    (
        TEXT,
        "name_2 name_5 area_class2 name_6 sales_channel sales_channep area_class area_name2",
    ),
    (TEXT, "drugstype material_code material_name material_spec"),
    (
        NUMBER,
        "nnum quantity norigtaxprice1 norigtaxnetprice norigmny1 ntotalincomemny norigsubmny1",
    ),
    (
        NUMBER,
        "norigdiscount1 net_amount_adj base_revenue_adj markup_revenue_adj two_inv_away_adj",
    ),
    (BooleanType(), "by_customer"),
    (INTEGER, "createtime"),
    (FLAG, "isvoid"),
)

# Maps sales system and staging ledger column names to ledger column names.
SOURCE_TO_LEDGER_NAMES = {
    "cperiod": "period",
    "fapiaoqijian": "invoice_period",
    "csaleinvoiceid": "invoice_id",
    "orderno": "order_no",
    "vbillcode": "doc_no",
    "firstvbillcode": "origin_doc_no",
    "cinvoicecustid": "customer_id",
    "vdef__1": "tax_invoice_no",
    "vdef__2": "tax_invoice_date",
    "vdef__3": "ship_date",
    "vdef__5": "custom_5",
    "name_2": "customer_name",
    "name_5": "sales_dept",
    "area_class2": "dept_region",
    "name_6": "sales_rep",
    "sales_channel": "channel",
    "sales_channep": "channel_rep",
    "area_class": "region_class",
    "area_name2": "province",
    "drugstype": "product_class",
    "material_code": "item_code",
    "material_name": "item_name",
    "material_spec": "item_spec",
    "nnum": "qty",
    "quantity": "case_count",
    "norigtaxprice1": "gross_unit_price",
    "norigtaxnetprice": "discounted_unit_price",
    "norigmny1": "net_amount",
    "ntotalincomemny": "gross_amount",
    "norigsubmny1": "offset_amount",
    "ntotalincomemny1": "pre_offset_amount",
    "norigdiscount1": "line_discount",
    "cdq_je_bhs": "pre_offset_ex_tax",
    "unitbaseprice": "unit_base_price",
    "minimumpriceamount": "base_amount",
    "dq_pz": "cur_discount",
    "dq_pz_bhs": "cur_discount_ex_tax",
    "sw_lpz_sr": "two_inv_away_revenue",
    "lpz_sr_hj": "two_inv_revenue_total",
    "sw_lpz_sr_hj": "two_inv_away_total",
    "js_lpz_fy": "two_inv_fee_calc",
    "zs_lpz_fy": "two_inv_fee_final",
    "bhdq_pz_cdq_bhs": "base_revenue_pre_cross",
    "fdq_pz": "cross_item",
    "fdq_pz_bcdq": "catchup_item",
    "fdq_pz_jt": "cross_shared",
    "fdq_pz_bcdq_jt": "catchup_shared",
    "fdq_pz_hj": "cross_total",
    "fdq_pz_bcdq_hj": "catchup_total",
    "fdq_pz_bcdq_bhs": "catchup_ex_tax",
    "fdq_pz_bhs": "cross_ex_tax",
    "pz_hj": "discount_total",
    "createtime": "create_time",
    "isvoid": "is_void",
}

# Measures stored as strings in the staging ledger until it is migrated.
STAGING_MEASURES = build_schema(
    (
        NUMBER,
        "nnum quantity norigtaxprice1 norigtaxnetprice norigmny1 ntotalincomemny norigsubmny1",
    ),
    (
        NUMBER,
        "ntotalincomemny1 norigdiscount1 cdq_je_bhs unitbaseprice minimumpriceamount dq_pz dq_pz_bhs",
    ),
    (NUMBER, "sw_lpz_sr lpz_sr_hj sw_lpz_sr_hj js_lpz_fy zs_lpz_fy bhdq_pz_cdq_bhs"),
    (NUMBER, "fdq_pz fdq_pz_bcdq fdq_pz_jt fdq_pz_bcdq_jt fdq_pz_hj fdq_pz_bcdq_hj"),
    (NUMBER, "fdq_pz_bcdq_bhs fdq_pz_bhs pz_hj"),
)
STAGING_KEY = build_schema((ID, "srcid"))
STAGING_NUMBERS = StructType([*STAGING_KEY, *STAGING_MEASURES])
STAGING_LINES = build_schema(
    (TEXT, "srcid cperiod csaleinvoiceid material_code"),
    (TEXT, " ".join(STAGING_MEASURES.names)),
)

# Document, audit and allocation columns that the migration adds to the staging ledger.
STAGING_ADDITIONS = build_schema(
    (INTEGER, "id"),
    (
        TEXT,
        "orderno fapiaoqijian csaleinvoicecode cinvoicecustid firstvbillcode cmaterialvid",
    ),
    (INTEGER, "rowpknum"),
    (FLAG, "status"),
    (INTEGER, "companyid createid"),
    (TEXT, "allnode"),
    (INTEGER, "createtime"),
    (FLAG, "isvoid"),
    (
        NUMBER,
        "dingdanchongdijine dingdanshuliang fpwlhzchongdijine fpwlhzshuliang dangqipiaozhefentand",
    ),
    (TEXT, "fdq_ftamount fdq_ftnum fdqb_ftamount fdqb_ftnum"),
)

# Optional document, audit and allocation columns stored alongside the ledger's reporting columns.
LEDGER_WORK_COLUMNS = build_schema(
    (
        TEXT,
        "invoice_period invoice_code doc_no origin_doc_no custom_5 dept_region product item_id",
    ),
    (INTEGER, "row_key_no order_seq company_id creator_id"),
    (FLAG, "status"),
    (TEXT, "all_node"),
    (NUMBER, "order_offset order_qty invoice_item_offset invoice_item_qty"),
    (NUMBER, "cur_discount_per_unit cross_discount_sales"),
    (TEXT, "cross_pool_amount cross_pool_qty catchup_pool_amount catchup_pool_qty"),
)

INPUT_SCHEMAS = {
    "ledger_lines": LEDGER,
    "source_lines": SOURCE_LINES,
    "staging_lines": STAGING_LINES,
    "base_prices": build_schema(
        (ID, "price_id"),
        (TEXT, "period item_code customer_id"),
        (DATE, "price_date"),
        (NUMBER, "unit_base_price"),
    ),
    "discount_pools": build_schema(
        (ID, "pool_id"),
        (TEXT, "period customer_id item_code kind"),
        (NUMBER, "amount"),
        (TEXT, "earned_period"),
        (TIMESTAMP, "booked_at"),
    ),
    "freight_bills": build_schema(
        (ID, "bill_id"), (TEXT, "period product_class"), (NUMBER, "amount")
    ),
    "routine_fees": build_schema(
        (ID, "entry_id"), (TEXT, "period item_code"), (NUMBER, "amount")
    ),
    "ledger_revisions": build_schema(
        (ID, "revision_id row_id"),
        (TIMESTAMP, "revised_at"),
        (
            NUMBER,
            "discount_total cogs surtax admin_expense rnd_expense finance_expense selling_expense",
        ),
    ),
    "drug_catalog": build_schema(
        (TEXT, "item_code item_name item_spec product product_class"),
        (INTEGER, "units_per_case"),
        (NUMBER, "routine_rate"),
    ),
    "item_costs": build_schema(
        (ID, "cost_id"), (TEXT, "period item_code"), (NUMBER, "unit_cost agri_share")
    ),
    "fee_rates": build_schema(
        (TEXT, "period"),
        (NUMBER, "surtax_rate admin_rate rnd_rate finance_rate two_invoice_rate"),
    ),
}
