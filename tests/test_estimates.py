"""Tests for estimation jobs: sketches are compared with exact results, and models are evaluated on holdout data."""

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginbook.plans.audits.sampling import audit_value_sample
from marginbook.plans.audits.sql import SAMPLING_WEIGHTS
from marginbook.plans.estimates import (
    demand,
    outlook,
    prices,
    segments,
    sketches,
    sql,
    voids,
)
from marginbook.sources.inputs import read_ledger, read_table
from marginbook.sources.schemas import INPUT_SCHEMAS
from marginbook.sources.stored import open_table
from tests.support import (
    assert_matches_sql,
    add_row_ids,
    collect_sorted_rows,
    run_sql,
    stored,
)


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def perturb_holdout_periods(spark, tables, from_period, **column_exprs):
    """Return job inputs with the given ledger columns altered in the holdout periods, to detect data leakage."""
    is_holdout = F.col("period") >= from_period
    overrides = {
        name: F.when(is_holdout, F.expr(expr)).otherwise(F.col(name))
        for name, expr in column_exprs.items()
    }
    return {"ledger_lines": read_ledger(spark, tables).withColumns(overrides)}


def test_distinct_counts_are_within_five_percent(spark, tables):
    *_, exact = run_sql(sql.ACTIVE_CUSTOMERS, tables)
    estimates = {
        row[:4]: row[4:]
        for row in sketches.approx_active_customers(spark, tables).collect()
    }
    assert set(estimates) == {row[:4] for row in exact}
    for row in exact:
        assert estimates[row[:4]] == pytest.approx(row[4:], rel=0.05)


def test_empty_ledger_has_no_active_customers(spark, make_tables):
    assert collect_sorted_rows(
        sketches.approx_active_customers(spark, make_tables())
    ) == [(3, None, None, 0, 0, 0)]


def test_margin_quantiles_are_within_one_percent_rank_error(spark, tables):
    *_, groups = run_sql(sql.SORTED_MARGIN_RATES, tables)
    estimates = {
        row[:2]: row[2:]
        for row in sketches.approx_margin_quantiles(spark, tables).collect()
    }
    assert len(estimates) == len(groups)
    for period, product_class, rates in groups:
        count, *quantiles = estimates[period, product_class]
        assert count == len(rates)
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.25, 0.5, 0.75, 0.95), quantiles):
            candidates = [
                rate
                for rank, rate in enumerate(rates, 1)
                if abs(rank - probability * count) <= 1 + count / 100
            ]
            assert min(abs(rate - quantile) for rate in candidates) < 1e-8


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    customer = (
        F.when(row_id % 3 == 0, 'hot "one",')
        .when(row_id % 450 == 1, "")
        .otherwise(row_id.cast("string"))
    )
    ledger = spark.range(180_000, numPartitions=5).select(
        customer.alias("customer_id"), F.lit("药").alias("item_code")
    )
    heavy_hitters = collect_sorted_rows(
        sketches.approx_heavy_customer_items(spark, {"ledger_lines": ledger})
    )
    assert heavy_hitters == [
        ("", "药", pytest.approx(400, abs=180), 180_000),
        ('hot "one",', "药", pytest.approx(60_000, abs=180), 180_000),
    ]


@pytest.mark.parametrize("share", [0.0015, 0.0001])
def test_heavy_hitters_match_exact_counts(spark, tables, share):
    *_, counts = run_sql(sql.LINES_PER_PAIR, tables)
    total_lines = sum(count for *_, count in counts)
    expected = {(*row, total_lines) for row in counts if row[2] > share * total_lines}
    assert (
        set(
            collect_sorted_rows(
                sketches.approx_heavy_customer_items(spark, tables, share)
            )
        )
        == expected
    )
    with pytest.raises(ValueError, match="min_share"):
        sketches.approx_heavy_customer_items(spark, tables, share / 1000)


def test_audit_sample_is_deterministic_and_proportional_in_every_row_range(
    spark, tables, as_if_large
):
    sample = collect_sorted_rows(audit_value_sample(spark, tables))
    assert sample == collect_sorted_rows(
        audit_value_sample(
            spark, {"ledger_lines": read_ledger(spark, tables).repartition(3)}
        )
    )
    hits = {row_id: count for row_id, *_, count in sample}
    *_, periods = run_sql(SAMPLING_WEIGHTS, tables)
    assert sum(hits.values()) == 25 * len(periods)
    for rows, period_weight in periods:
        cumulative_errors = [Fraction(0)]
        for row_id, weight in rows:
            cumulative_errors.append(
                cumulative_errors[-1]
                + hits.get(row_id, 0)
                - 25 * Fraction(weight) / Fraction(period_weight)
            )
        assert cumulative_errors[-1] == 0
        assert max(cumulative_errors) - min(cumulative_errors) < 1


# Fewer orders per customer-item pair mean noisier data, so the model gains less over the baselines.
@pytest.mark.parametrize(("scale", "error_ratio"), [("sf0.01", 1), ("sf0.1", 0.9)])
def test_demand_forecast_beats_both_baselines_on_holdout_months(
    spark, data_dir, location, scale, error_ratio
):
    sample_tables = str(data_dir / scale)
    forecast = demand.demand_forecast(spark, sample_tables, location)
    *_, actuals = run_sql(sql.MONTHLY_DEMAND, sample_tables)
    qty = defaultdict(int, {tuple(key): value for *key, value in actuals})
    pairs = {(customer, item) for customer, item, period in qty if period < "2025-10"}
    rows = collect_sorted_rows(forecast)
    assert {row[:3] for row in rows} == {
        (*pair, f"2025-{month}") for pair in pairs for month in (10, 11, 12)
    }
    assert all(
        actual == qty[tuple(key)] and predicted >= 0 for *key, actual, predicted in rows
    )

    predictions = np.array(
        [(row[4], 0, qty[(*row[:2], "2025-09")]) for row in rows], float
    )
    rmse = np.sqrt(
        ((predictions - np.array([row[3:4] for row in rows], float)) ** 2).mean(axis=0)
    )
    assert rmse[0] < error_ratio * rmse[1:].min()
    assert tuple(stored(spark, location, "quality").first()) == pytest.approx(rmse)

    perturbed_forecast = demand.demand_forecast(
        spark, perturb_holdout_periods(spark, sample_tables, "2025-10", qty="qty * 9")
    )
    assert collect_sorted_rows(
        perturbed_forecast.drop("actual_qty")
    ) == collect_sorted_rows(forecast.drop("actual_qty"))


def test_demand_forecast_beats_baselines_in_backtest_six_months_earlier(
    spark, data_dir, location
):
    backtest_ledger = read_ledger(spark, str(data_dir / "sf0.1")).where(
        "period <= '2025-06'"
    )
    demand.demand_forecast(spark, {"ledger_lines": backtest_ledger}, location)
    model_rmse, *baseline_rmses = stored(spark, location, "quality").first()
    assert model_rmse < min(baseline_rmses)


def test_demand_forecast_preserves_constant_demand_and_dampens_outliers(
    spark, make_tables
):
    def make_orders(customer, quantities):
        pair = {"customer_id": customer, "item_code": customer}
        return [
            {**pair, "period": f"2025-{month:02d}", "qty": qty}
            for month, qty in enumerate(quantities, 1)
        ]

    ledger = make_orders("steady", [50] * 12) + make_orders(
        "freak", [50] * 8 + [50_000] + [50] * 3
    )
    forecast = demand.demand_forecast(
        spark, make_tables(ledger_lines=add_row_ids("row_id", ledger))
    )
    predictions = dict(
        forecast.select("customer_id", "forecast_qty").distinct().collect()
    )
    assert predictions["steady"] == 50
    assert 50 < predictions["freak"] < 100


def test_base_price_estimate_beats_item_mean_without_target_leakage(
    spark, sample_tables, location
):
    estimates = prices.base_price_estimate(spark, sample_tables, location)
    ledger = read_ledger(spark, sample_tables).selectExpr(
        "row_id", "item_code", "double(unit_base_price) AS price"
    )
    pdf = estimates.join(ledger, "row_id").toPandas()
    pdf["item_mean"] = pdf.item_code.map(
        pdf[pdf.row_use == "train"].groupby("item_code").price.mean()
    )
    test_pdf = pdf[(pdf.row_use == "test") & pdf.item_mean.notna()]
    model_mape, baseline_mape = (
        (test_pdf[name] / test_pdf.price - 1).abs().mean()
        for name in ("estimated_price", "item_mean")
    )
    assert (pdf.estimated_price > 0).all()
    assert model_mape < 0.5 * baseline_mape
    assert tuple(stored(spark, location, "quality").first()) == pytest.approx(
        (len(test_pdf), model_mape, baseline_mape)
    )

    perturbed_tables = perturb_holdout_periods(
        spark, sample_tables, "2025-10", unit_base_price="unit_base_price * 9"
    )
    perturbed_estimates = [
        price
        for *_, price in collect_sorted_rows(
            prices.base_price_estimate(spark, perturbed_tables)
        )
    ]
    assert perturbed_estimates == pytest.approx(
        [price for *_, price in collect_sorted_rows(estimates)]
    )


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, sample_tables, location
):
    result = segments.customer_segments(spark, sample_tables, location)
    pdf = result.toPandas()
    points = pdf[list(segments.FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[range(len(pdf)), pdf.segment].sum() < 0.5 * (points**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() > 0.95

    features = segments.build_customer_features(read_ledger(spark, sample_tables))
    assert collect_sorted_rows(
        segments.assign_segments(features, open_table(spark, location))
    ) == collect_sorted_rows(result)


def test_void_risk_ranks_holdout_invoices_without_label_leakage(
    spark, sample_tables, location
):
    scores = voids.void_risk_model(spark, sample_tables, location)
    test_pdf = scores.where("is_test").toPandas()
    pairwise_diffs = (
        test_pdf.void_risk[test_pdf.voided].to_numpy()[:, None]
        - test_pdf.void_risk[~test_pdf.voided].to_numpy()
    )
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert auc > 0.75
    assert stored(spark, location, "quality").first().area_under_roc == pytest.approx(
        auc
    )

    is_test = F.col("invoice_id").isin(list(test_pdf.invoice_id))
    perturbed_ledger = read_ledger(spark, sample_tables).withColumn(
        "is_void", F.when(is_test, 1).otherwise(F.col("is_void"))
    )
    perturbed_scores = [
        risk
        for *_, risk in collect_sorted_rows(
            voids.void_risk_model(spark, {"ledger_lines": perturbed_ledger})
        )
    ]
    assert perturbed_scores == pytest.approx(
        [risk for *_, risk in collect_sorted_rows(scores)]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "figure", "limit", "other_columns"),
    [
        (demand.demand_forecast, "forecast_qty", math.inf, None),
        (prices.base_price_estimate, "estimated_price", math.inf, sql.PRICE_ROW_SPLITS),
        (segments.customer_segments, "segment", 5, sql.CUSTOMER_FEATURES),
        (voids.void_risk_model, "void_risk", 1, sql.INVOICE_LABELS),
    ],
    ids=["demand", "prices", "segments", "voids"],
)
def test_models_return_finite_predictions_for_edge_case_rows(
    spark, awkward_tables, job, figure, limit, other_columns
):
    result = job(spark, awkward_tables)
    predictions = [value for (value,) in result.select(figure).collect()]
    assert predictions and all(0 <= value < limit for value in predictions)
    if other_columns:
        assert_matches_sql(result.drop(figure), other_columns, awkward_tables)


def test_profit_forecast_totals_match_across_rollup_levels(spark, tables):
    result = outlook.next_year_profit_forecast(spark, tables)
    measure_columns = result.columns[5:]
    totals = result.groupBy("rolled_up", "period").agg(*map(F.sum, measure_columns))
    assert totals.count() == 8 * 12
    assert totals.drop("rolled_up").distinct().count() == 12


def test_profit_forecast_is_flat_for_constant_history(spark, make_tables):
    periods = [f"{year}-{month:02d}" for year in (2024, 2025) for month in range(1, 13)]
    sale = {
        "item_code": "A",
        "qty": 10,
        "restored_revenue": 1000,
        "freight": 5,
        "selling_expense": 100,
    }
    tables = make_tables(
        ledger_lines=add_row_ids(
            "row_id", [{**sale, "period": period} for period in periods]
        ),
        discount_pools=add_row_ids(
            "pool_id",
            [{"period": period, "kind": "cross", "amount": 113} for period in periods],
        ),
        item_costs=[
            {
                "cost_id": 1,
                "period": "2025-12",
                "item_code": "A",
                "unit_cost": 40,
                "agri_share": "0.5",
            }
        ],
        fee_rates=[
            {"period": "2025-11", "admin_rate": "0.05"},
            {"period": "2025-12", "surtax_rate": "0.01"},
        ],
    )
    grand_totals = (
        outlook.next_year_profit_forecast(spark, tables)
        .where("rolled_up = 7")
        .drop("rolled_up", *outlook.DIMENSIONS)
    )
    assert collect_sorted_rows(grand_totals) == [
        (f"2026-{month:02d}", 10, 1000, 100, 403, 100, 60, 437, 337)
        for month in range(1, 13)
    ]


def test_profit_forecast_backtest_is_close_to_actual_revenue(spark, sample_tables):
    history = {name: read_table(spark, sample_tables, name) for name in INPUT_SCHEMAS}
    history = {
        name: df.where("period < '2025'")
        for name, df in history.items()
        if "period" in df.columns
    }
    projected = (
        outlook.next_year_profit_forecast(spark, history)
        .where("rolled_up = 7")
        .agg(F.sum("revenue"))
    )
    actual = (
        read_ledger(spark, sample_tables)
        .where("period LIKE '2025-%'")
        .agg(F.sum("restored_revenue"))
    )
    assert float(projected.first()[0]) == pytest.approx(
        float(actual.first()[0]), rel=0.15
    )
