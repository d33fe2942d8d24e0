"""Streaming jobs under restarts, repeated batches and arrivals in the wrong order."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marginbook.operators.pricing import PriceBook
from marginbook.plans.ledger.access import write_ledger
from marginbook.policy import GENERIC, SPECIALTY
from marginbook.sources.inputs import read_ledger, read_table
from marginbook.sources.schemas import INPUT_SCHEMAS
from marginbook.sources.stored import open_ledger, open_table
from marginbook.sources.versioned import VersionedTable
from marginbook.streaming import corrections, lines, prices, write_back
from marginbook.streaming.replay import read_parquet_stream
from marginbook.streaming.sinks import append_idempotently
from tests.exact_jobs import REFERENCE_SQL_BY_JOB
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_df,
    collect_sorted_rows,
    run_concurrently,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Puts rows into an inbox, then runs a job from its saved progress until it has caught up."""

    def run(name, rows, job):
        inbox = str(tmp_path / "inbox")
        schema = INPUT_SCHEMAS[name]
        spark.createDataFrame(make_arrow_table(schema, rows), schema).write.mode(
            "append"
        ).parquet(inbox)
        job(read_parquet_stream(spark, inbox, schema, 100)).trigger(
            availableNow=True
        ).start().awaitTermination()

    return run


@pytest.fixture
def crash_after_first_save(monkeypatch):
    """The first version that any table publishes is followed by a failure, so its batch is run again."""
    publish = VersionedTable._publish
    crashes = [ConnectionError("lost after saving")]

    def publish_and_crash(*args, **notes):
        publish(*args, **notes)
        if crashes:
            raise crashes.pop()

    monkeypatch.setattr(VersionedTable, "_publish", publish_and_crash)


@pytest.mark.usefixtures("crash_after_first_save")
def test_lines_are_posted_once_despite_a_crash_and_repeated_deliveries(
    spark, make_tables, location, deliver
):
    posted = open_table(spark, location)
    book = PriceBook(read_table(spark, make_tables(), "base_prices"))
    good, bad, late = (
        {"id": number, "drugstype": GENERIC, "cperiod": period}
        for number, period in enumerate(["2025-01", "2025-13", "2024-01"])
    )

    def job(stream):
        return lines.post_generic_lines(stream, book, posted)

    with pytest.raises(StreamingQueryException):
        deliver("source_lines", [good, bad, good], job)
    deliver("source_lines", [bad, late, good], job)
    assert collect_sorted_rows(posted.read().select("id")) == [(0,), (2,)]
    assert collect_sorted_rows(
        posted.side_table("quarantine").read().select("id", "period")
    ) == [(1, "2025-13")]


@pytest.mark.usefixtures("crash_after_first_save")
def test_pairs_are_appended_once_whichever_line_comes_first(spark, location, deliver):
    pairs = open_table(spark, location)

    def line(number, doc, origin=None):
        return {
            "id": number,
            "vbillcode": doc,
            "firstvbillcode": origin,
            "material_code": "A",
            "createtime": 0,
        }

    def job(stream):
        return corrections.match_corrections(stream, pairs)

    with pytest.raises(StreamingQueryException):
        deliver(
            "source_lines", [line(1, "X"), line(2, "Y", "X"), line(3, "Z", "W")], job
        )
    deliver("source_lines", [line(4, "W"), line(5, "V", "X"), line(1, "X")], job)
    assert collect_sorted_rows(pairs.read().select("correction_id", "original_id")) == [
        (2, 1),
        (3, 4),
        (5, 1),
    ]


@pytest.mark.usefixtures("crash_after_first_save")
def test_a_pool_counts_once_and_only_its_customers_rows_are_rewritten(
    spark, make_tables, location, deliver
):
    sales = [
        {"row_id": n, "period": "2025-01", "customer_id": customer, "qty": 1}
        for n, customer in enumerate("KL")
    ]
    ledger = read_ledger(spark, make_tables(ledger_lines=sales))
    shares = open_table(spark, location, key=["row_id"])
    pools = [
        {
            "pool_id": n,
            "period": "2025-01",
            "customer_id": customer,
            "kind": "cross",
            "amount": 10,
        }
        for n, customer in enumerate("KLK")
    ]

    def job(stream):
        return write_back.reallocate_discounts(stream, ledger, shares)

    with pytest.raises(StreamingQueryException):
        deliver("discount_pools", pools[:2], job)
    deliver("discount_pools", pools[2:], job)
    assert collect_sorted_rows(shares.read()) == [(0, 20, 0), (1, 10, 0)]
    assert spark.read.parquet(shares.latest().parts[-1].path).count() == 1


def test_an_older_or_repeated_revision_changes_nothing(
    spark, make_tables, location, deliver
):
    ledger = open_ledger(
        spark,
        make_tables(ledger_lines=[{"row_id": 1, "product_class": SPECIALTY}]),
        location,
    )
    newer = {
        "revision_id": 1,
        "row_id": 1,
        "revised_at": datetime(2025, 2, 1),
        "cogs": 20,
    }
    older = {
        "revision_id": 2,
        "row_id": 1,
        "revised_at": datetime(2025, 1, 1),
        "cogs": 10,
    }
    for arriving in ([newer], [older], [newer]):
        deliver(
            "ledger_revisions",
            arriving,
            lambda stream: write_back.write_back_revisions(stream, ledger),
        )
    assert collect_sorted_rows(ledger.read().select("revision_id", "cogs")) == [(1, 20)]
    assert ledger.latest().number == 2


def test_a_replay_takes_several_batches_and_the_table_is_current_after_each(
    spark, awkward_tables, location
):
    prices.stream_current_price_list(spark, awkward_tables, location)
    assert len(list(Path(location, "progress", "commits").glob("[0-9]*"))) == 3
    table = open_table(spark, location)
    first, second, third = (
        table.read(version=n).selectExpr("sum(candidates)").first()[0]
        for n in (1, 2, 3)
    )
    assert 0 < first < second < third


def test_replaying_a_table_again_delivers_nothing_twice(
    spark, awkward_tables, location
):
    first = collect_sorted_rows(
        prices.stream_current_price_list(spark, awkward_tables, location)
    )
    assert (
        collect_sorted_rows(
            prices.stream_current_price_list(spark, awkward_tables, location)
        )
        == first
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_a_replay_of_part_of_a_table_and_then_of_all_of_it_equals_a_fresh_one(
    spark, awkward_tables, tmp_path
):
    def check(job, name):
        given = {
            table: read_table(spark, awkward_tables, table) for table in INPUT_SCHEMAS
        }
        location = str(tmp_path / job.__name__)
        job(
            spark,
            given | {name: given[name].filter(F.hash(given[name][0]) > 0)},
            location,
        )
        assert_matches_sql(
            job(spark, awkward_tables, location),
            REFERENCE_SQL_BY_JOB[job],
            awkward_tables,
        )

    streamed = {
        lines.stream_post_generic_lines: "source_lines",
        lines.stream_daily_revenue: "source_lines",
        corrections.stream_correction_matching: "source_lines",
        prices.stream_current_price_list: "base_prices",
        write_back.stream_specialty_write_back: "ledger_revisions",
        write_back.stream_discount_reallocation: "discount_pools",
    }
    run_concurrently(*(partial(check, job, name) for job, name in streamed.items()))


@pytest.mark.usefixtures("crash_after_first_save")
def test_an_interrupted_replay_is_finished_before_new_rows_are_delivered(
    spark, make_tables, location
):
    candidates = [
        {"price_id": number, "period": "2025-01", "item_code": "A"}
        for number in range(4)
    ]
    with pytest.raises(StreamingQueryException):
        prices.stream_current_price_list(
            spark, make_tables(base_prices=candidates[:3]), location
        )
    current = prices.stream_current_price_list(
        spark, make_tables(base_prices=candidates), location
    )
    assert collect_sorted_rows(current.select("price_id", "candidates")) == [(3, 4)]


def test_a_batch_of_pools_opens_no_other_month_of_the_ledger(
    spark, make_tables, tmp_path, location, deliver
):
    sales = [
        {"row_id": month, "period": f"2025-0{month}", "customer_id": "K", "qty": 1}
        for month in (1, 2)
    ]
    ledger = write_ledger(
        spark, make_tables(ledger_lines=sales), str(tmp_path / "ledger")
    )
    (february,) = tmp_path.glob("ledger/data/*/*2025-02/*.parquet")
    february.write_bytes(b"deliberately unreadable")
    shares = open_table(spark, location, key=["row_id"])
    pool = {
        "pool_id": 1,
        "period": "2025-01",
        "customer_id": "K",
        "kind": "cross",
        "amount": 10,
    }
    deliver(
        "discount_pools",
        [pool],
        lambda stream: write_back.reallocate_discounts(stream, ledger, shares),
    )
    assert collect_sorted_rows(shares.read()) == [(1, 10, 0)]


def corrupt_parquet_pages(folder):
    """Deliberately corrupt Parquet files but for their footers, so that only a scan that skips them can succeed."""
    for path in Path(folder).rglob("*.parquet"):
        content = path.read_bytes()
        footer = 8 + int.from_bytes(content[-8:-4], "little")
        path.write_bytes(
            content[:4].ljust(len(content) - footer, b"\xff") + content[-footer:]
        )
        path.with_name(f".{path.name}.crc").write_bytes(b"")


def test_a_batch_of_revisions_skips_files_outside_its_ids(
    spark, make_tables, location, deliver
):
    old, new = (
        make_tables(ledger_lines=[{"row_id": row_id, "product_class": SPECIALTY}])
        for row_id in (1, 500)
    )
    ledger = open_ledger(spark, old, location)
    ledger.append(read_ledger(spark, new))
    corrupt_parquet_pages(old)
    revision = {"revision_id": 1, "row_id": 500, "cogs": 20}
    deliver(
        "ledger_revisions",
        [revision],
        lambda stream: write_back.write_back_revisions(stream, ledger),
    )
    assert ledger.read().filter("row_id = 500").first().cogs == 20
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ledger.read().collect()


def test_a_batch_of_lines_skips_those_seen_long_before_it(spark, location, deliver):
    pairs = open_table(spark, location)
    line = {"vbillcode": "X", "material_code": "A"}
    job = partial(corrections.match_corrections, pairs=pairs)
    deliver("source_lines", [{**line, "id": 1, "createtime": 0}], job)
    corrupt_parquet_pages(Path(location, "side", "seen_lines"))
    line["createtime"] = 10**9
    deliver(
        "source_lines",
        [{**line, "id": 2}, {**line, "id": 3, "vbillcode": "Y", "firstvbillcode": "X"}],
        job,
    )
    assert collect_sorted_rows(pairs.read().select("correction_id", "original_id")) == [
        (3, 2)
    ]


def test_many_batches_leave_few_parts(spark, location):
    table = open_table(spark, location)
    for batch_id in [*range(9), 8]:
        append_idempotently(
            table, spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    assert (len(table.latest().parts), table.read().count()) == (2, 9)


def test_a_busy_document_is_paired_in_many_tasks_and_the_window_is_inclusive(spark):
    day = 24 * 60 * 60
    known = [(n, "X", None, "A", 1, 0, n % 2 == 0) for n in range(60)]
    known += [
        (100 + n, "Y", "X", "A", 1, (-day, day, day + 1)[n % 3], n < 30)
        for n in range(60)
    ]
    columns = "id int, doc_no string, origin_doc_no string, item_code string, qty int, create_time int, is_new boolean"
    pairs = corrections.correction_pairs(
        make_df(spark, columns, known), timedelta(days=1), lines_per_cell=5
    )
    found = pairs.select(
        "correction_id", "original_id", F.spark_partition_id()
    ).collect()
    assert len({row[:2] for row in found}) == len(found) == 40 * 60 - 20 * 30
    assert len({row[2] for row in found}) >= min(
        4, spark.sparkContext.defaultParallelism
    )
