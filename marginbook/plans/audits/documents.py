"""Document audits: tax invoice numbers, returns and correction chains."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.money import TOTAL_TYPE, finish_totals, multiply, total
from marginbook.operators import ordered
from marginbook.operators.graph import trace_roots
from marginbook.operators.joins import join_skewed_lookup, broadcast_if_small
from marginbook.operators.winners import deduplicate_lines
from marginbook.sources.inputs import Tables, read_deliveries, read_ledger
from marginbook.sources.workspace import materialize


def tax_invoice_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find gaps in the tax invoice number sequence and numbers reused across invoices.

    Gaps are detected by comparing adjacent used numbers, so the cost is independent of gap length.
    """
    used_numbers = (
        read_ledger(spark, tables)
        .filter(F.col("tax_invoice_no").rlike(r"\A[0-9]{1,18}\z"))
        .groupBy(F.col("tax_invoice_no").try_cast("bigint").alias("number"))
        .agg(F.count_distinct("invoice_id").alias("invoices"))
    )
    number = F.col("number")
    prev_number = F.col("before")
    gap = alias_columns(
        finding=F.lit("gap"),
        first_no=prev_number + 1,
        last_no=number - 1,
        how_many=number - prev_number - 1,
    )
    reuse = alias_columns(
        finding=F.lit("reused"), first_no=number, last_no=number, how_many="invoices"
    )
    findings = F.array(
        F.when(number > prev_number + 1, F.struct(*gap)),
        F.when(F.col("invoices") > 1, F.struct(*reuse)),
    )
    sequence_df = ordered.with_running_measures(
        used_numbers, [], ["number"], before=ordered.lag_value("number")
    )
    return sequence_df.select(F.inline(findings)).filter(all_not_null("finding"))


def match_returns_to_sales(spark: SparkSession, tables: Tables) -> DataFrame:
    """As-of join each return to the customer's latest purchase of the item and compute the excess refund.

    Sales are first reduced to one per day, which bounds each customer and item's window by the number of days.
    """
    daily_keys = ("customer_id", "item_code", "invoice_date")
    ledger = read_ledger(spark, tables).select(
        "row_id", *daily_keys, "qty", *alias_columns(price="discounted_unit_price")
    )
    is_return = F.col("qty") < 0
    sale = F.when(~is_return, F.struct("row_id", "invoice_date", "price"))
    as_of_window = Window.partitionBy("customer_id", "item_code").orderBy(
        "invoice_date"
    )
    latest_sales = (
        ledger.filter(all_not_null(*daily_keys) & (F.col("qty") != 0))
        .groupBy(*daily_keys)
        .agg(*alias_columns(sale=F.max(sale), has_returns=F.max(is_return)))
        .withColumn("sale", F.last("sale", ignorenulls=True).over(as_of_window))
        .filter("has_returns")
    )
    return join_skewed_lookup(
        ledger.filter(is_return), latest_sales, daily_keys
    ).select(
        "row_id",
        *alias_columns(
            sale_row_id="sale.row_id",
            days_since_sale=F.datediff("invoice_date", "sale.invoice_date"),
            excess_refund=multiply(
                F.col("price") - F.col("sale.price"), -F.col("qty"), TOTAL_TYPE
            ),
        ),
    )


def correction_chain_roots(spark: SparkSession, tables: Tables) -> DataFrame:
    """Trace each document's correction chain to its root invoice and compute the chain's net amount.

    If a document corrects several others, its parent is the one with the lowest number. A document that is in or
    leads into a cycle has no root. The many documents without a parent are excluded from the traversal.
    """
    deliveries = read_deliveries(spark, tables).filter(all_not_null("doc_no"))
    documents = materialize(
        deduplicate_lines(deliveries)
        .groupBy("doc_no")
        .agg(total("net_amount").alias("net_amount"))
    )
    edges = (
        deliveries.filter(F.col("origin_doc_no") != F.col("doc_no"))
        .select(*alias_columns(node="doc_no", parent="origin_doc_no"))
        .distinct()
    )
    parents = (
        join_skewed_lookup(
            edges,
            documents.select(*alias_columns(parent="doc_no")),
            ["parent"],
            "inner",
            "node",
        )
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    corrections = trace_roots(parents).select(
        *alias_columns(doc_no="node", chain=F.struct("root", "depth"))
    )
    self_root = F.struct(*alias_columns(root="doc_no", depth=F.lit(0).cast("bigint")))
    docs_with_roots = (
        documents.join(corrections, "doc_no", "left")
        .withColumn("chain", F.coalesce("chain", self_root))
        .select(
            "doc_no",
            *alias_columns(
                root_doc_no="chain.root", depth=F.col("chain.depth").cast("int")
            ),
            "net_amount",
        )
    )
    chain_totals = (
        docs_with_roots.groupBy("root_doc_no")
        .agg(
            *alias_columns(chain_net_amount=total("net_amount"), documents=F.count("*"))
        )
        .filter(F.col("documents") > 1)
        .drop("documents")
    )
    chain_net = F.when(
        all_not_null("root_doc_no"), F.coalesce("chain_net_amount", "net_amount")
    )
    docs_with_totals = join_skewed_lookup(
        docs_with_roots,
        broadcast_if_small(chain_totals),
        ["root_doc_no"],
        identity="doc_no",
    )
    return finish_totals(docs_with_totals.withColumn("chain_net_amount", chain_net))
