"""Aggregate expenses offset against invoices at the grain at which they are settled."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.money import finish_totals, total
from marginbook.operators import discounts
from marginbook.operators.graph import connected_components
from marginbook.operators.joins import join_skewed_lookup
from marginbook.sources.inputs import Tables, read_ledger
from marginbook.sources.workspace import materialize


def order_offset_totals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sum offset expenses and quantity per order."""
    return discounts.order_totals(read_ledger(spark, tables))


def invoice_item_totals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sum offset expenses and quantity per invoice and item."""
    return discounts.invoice_item_totals(read_ledger(spark, tables))


def offset_totals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Join order and invoice-item totals to every ledger row, leaving nulls where there is no match."""
    ledger = read_ledger(spark, tables)
    df = ledger.select("row_id", *discounts.ORDER, *discounts.INVOICE_ITEM_KEYS)
    df = join_skewed_lookup(
        df, discounts.invoice_item_totals(ledger), discounts.INVOICE_ITEM_KEYS
    )
    df = join_skewed_lookup(
        df, discounts.order_totals(ledger), discounts.ORDER, sample_from=ledger
    )
    return df.select(
        "row_id", "order_offset", "order_qty", "invoice_item_offset", "invoice_item_qty"
    )


def order_invoice_clusters(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster invoices linked by shared orders, directly or transitively, and sum each cluster's offsets.

    The many invoices that share no order are excluded from the connected components computation.
    """
    pairs = materialize(
        read_ledger(spark, tables)
        .filter(all_not_null("invoice_id"))
        .groupBy("invoice_id", "order_no")
        .agg(
            *alias_columns(
                cluster_offset=total("offset_amount"), cluster_qty=total("qty")
            )
        )
    )
    edges = materialize(_build_invoice_edges(pairs))
    components = connected_components(edges).select(
        *alias_columns(invoice_id="node", cluster_id="component")
    )
    invoices = materialize(
        _aggregate_invoice_totals(pairs, edges).join(components, "invoice_id", "left")
    )

    connected = invoices.filter(all_not_null("cluster_id"))
    isolated = invoices.filter(~all_not_null("cluster_id"))
    clusters = connected.groupBy("cluster_id").agg(
        F.count("*").alias("invoice_count"), *_cluster_agg_exprs()
    )
    return finish_totals(
        join_skewed_lookup(
            connected, clusters, ["cluster_id"], "inner", "invoice_id"
        ).unionByName(
            isolated.withColumns(
                {"cluster_id": F.col("invoice_id"), "invoice_count": F.lit(1)}
            )
        )
    )


def _build_invoice_edges(pairs: DataFrame) -> DataFrame:
    """Build edges to each order's first invoice from its other invoices, avoiding an edge for every invoice pair."""
    orders = pairs.groupBy("order_no").agg(
        *alias_columns(first_invoice=F.min("invoice_id"), invoices=F.count("*"))
    )
    return (
        join_skewed_lookup(
            pairs,
            orders.filter(F.col("invoices") > 1),
            ["order_no"],
            "inner",
            "invoice_id",
        )
        .filter(F.col("invoice_id") != F.col("first_invoice"))
        .select(*alias_columns(node="invoice_id", other="first_invoice"))
    )


def _aggregate_invoice_totals(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Aggregate per invoice, subtracting one order per edge so each order counts only toward its first invoice."""
    return (
        pairs.withColumn("order_count", all_not_null("order_no").cast("int"))
        .unionByName(
            edges.select(*alias_columns(invoice_id="node", order_count=F.lit(-1))),
            allowMissingColumns=True,
        )
        .groupBy("invoice_id")
        .agg(*_cluster_agg_exprs())
    )


def _cluster_agg_exprs() -> list[Column]:
    amounts = {name: total(name) for name in ("cluster_offset", "cluster_qty")}
    return alias_columns(order_count=F.sum("order_count"), **amounts)
