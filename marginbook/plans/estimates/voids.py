"""Predict the risk that an invoice is voided. This matters because the report includes voided revenue."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import all_not_null, alias_columns
from marginbook.functions.money import ratio
from marginbook.functions.text import to_id
from marginbook.operators import ordered
from marginbook.operators.months import month_span, with_month
from marginbook.plans.estimates.records import (
    load_parameters,
    report_metrics,
    save_parameters,
)
from marginbook.sources.inputs import Tables, read_ledger
from marginbook.sources.stored import open_table
from marginbook.sources.versioned import VersionedTable
from marginbook.sources.workspace import materialize


def void_risk_model(
    spark: SparkSession,
    tables: Tables,
    location: str | None = None,
    test_months: int = 6,
) -> DataFrame:
    """Score every invoice with a logistic regression trained on all but the last `test_months` months.

    The model is saved at `location` and scoring uses the saved copy. The ROC AUC on the held-out invoices
    is saved with it.
    """
    invoices = materialize(build_invoice_features(read_ledger(spark, tables)))
    _, last_month = month_span(invoices)
    invoices = invoices.withColumn("is_test", F.col("month") > last_month - test_months)

    model = open_table(spark, location, "void-risk-model")
    intercept, weights = _fit_logistic_regression(invoices.filter(~F.col("is_test")))
    save_parameters(
        model, features=list(_feature_exprs()), weights=weights, intercept=intercept
    )
    predictions = score_invoices(invoices, model)
    report_metrics(model, _compute_roc_auc(predictions.filter("is_test")))
    return predictions.select("invoice_id", "voided", "is_test", "void_risk")


def build_invoice_features(ledger: DataFrame) -> DataFrame:
    """Build one row per invoice with its latest `month`, the `voided` label and risk features in [0, 1]."""
    return (
        with_month(ledger.filter(all_not_null("invoice_id")))
        .groupBy("invoice_id")
        .agg(
            *alias_columns(
                month=F.max("month"), voided=F.count_if(F.col("is_void") == 1) > 0
            ),
            *(
                F.zeroifnull(feature.cast("double")).alias(name)
                for name, feature in _feature_exprs().items()
            ),
        )
    )


def score_invoices(invoices: DataFrame, model: VersionedTable) -> DataFrame:
    """Add `void_risk` from a saved model to the output of `build_invoice_features`."""
    params = load_parameters(model)
    log_odds = sum(
        F.col(name) * weight
        for name, weight in zip(params["features"], params["weights"])
    )
    return invoices.withColumn(
        "void_risk", 1 / (1 + F.exp(-log_odds - params["intercept"]))
    )


def _feature_exprs() -> dict[str, Column]:
    """Return aggregates for features known at invoice issue time. The void flag is excluded to avoid label leakage."""

    def fraction_where(condition: Column) -> Column:
        return F.avg(condition.cast("int"))

    return {
        "no_tax_number": fraction_where(F.isnull(to_id("tax_invoice_no"))),
        "no_tax_date": fraction_where(F.isnull("tax_invoice_date")),
        "at_month_end": fraction_where(
            F.datediff(F.last_day("invoice_date"), "invoice_date") < 3
        ),
        "returned": fraction_where(F.col("qty") < 0),
        "far_from_base_price": F.max(
            ~ratio("discounted_unit_price", "unit_base_price").between(1 / 3, 3)
        ),
    }


def _fit_logistic_regression(train_df: DataFrame) -> tuple[float, list[float]]:
    """Return the fitted intercept and weights, falling back to a smoothed base rate if either class is absent."""
    feature_names = list(_feature_exprs())
    num_positive, num_negative = train_df.agg(
        F.count_if("voided"), F.count_if(~F.col("voided"))
    ).first()
    if not num_positive or not num_negative:
        return math.log((num_positive + 1) / (num_negative + 1)), [0.0] * len(
            feature_names
        )
    examples = train_df.select(
        *alias_columns(
            features=array_to_vector(F.array(*feature_names)),
            label=F.col("voided").cast("double"),
        )
    )
    lr_model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(examples)
    return lr_model.intercept, lr_model.coefficients.toArray().tolist()


def _compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a voided invoice scores above a non-voided one, with ties counting half."""
    counts_by_score = predictions.groupBy("void_risk").agg(
        *alias_columns(voided=F.count_if("voided"), kept=F.count_if(~F.col("voided")))
    )
    ranked = ordered.with_running_measures(
        counts_by_score,
        [],
        ["void_risk"],
        kept_below=ordered.sum_before("kept", "bigint"),
    )
    u_statistic = F.sum(F.col("voided") * (F.col("kept_below") + F.col("kept") / 2))
    auc = ratio(u_statistic, F.sum("voided").cast("double") * F.sum("kept"))
    return ranked.agg(
        *alias_columns(
            voided_invoices=F.sum("voided"),
            other_invoices=F.sum("kept"),
            area_under_roc=auc,
        )
    )
