"""Streaming jobs never drop or duplicate records, regardless of crashes or message order."""

from __future__ import annotations

import os
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from basketry.schemas import AISLES, LINE_FEED, ORDER_FEED
from basketry.sources.lake import Lake, read_lake_star
from basketry.sources.store import TableStore
from basketry.sqltext import load_sql
from basketry.streaming import arrivals, live_lines, live_orders, trends
from basketry.streaming.runner import run_available_now, read_feed_stream
from tests.comparing import assert_matches_sql, to_multiset, run_sql, fetch_sql_rows
from tests.measuring import measure_job_group
from tests.running import start_cases
from tests.snapshots import SCHEMAS, make_message, order, write_files

# Maps each job to (input feeds, output table name or reader function, reference SQL name).
JOBS = {
    live_lines.store_line_messages: (
        [LINE_FEED],
        "line_messages",
        "distinct_line_messages",
    ),
    live_lines.track_reorder_percentages: (
        [LINE_FEED],
        "live_reordered_percentage",
        "live_percentages",
    ),
    live_orders.track_latest_orders: (
        [ORDER_FEED],
        live_orders.latest_orders,
        "latest_orders",
    ),
    live_orders.match_lines_to_orders: (
        [LINE_FEED, ORDER_FEED],
        live_orders.line_matches,
        "line_matches",
    ),
    trends.track_hourly_orders: ([ORDER_FEED], "hourly_orders", "hourly_orders"),
    trends.track_department_demand: (
        [LINE_FEED],
        "department_demand",
        "department_demand",
    ),
}
CRASH_POINTS = [None, "before publishing", "after publishing"]


class CrashingStore(TableStore):
    """Table store that injects a failure into its next change, at the point set in ``crash``."""

    crash = None

    @contextmanager
    def change(self):
        crash_point, self.crash = self.crash, None
        with super().change() as transaction:
            yield transaction
            if crash_point == "before publishing":
                raise OSError(crash_point)
        if crash_point:
            raise OSError(crash_point)

    def survive(self, crash_point, writer):
        if crash_point:
            self.crash = crash_point
            with pytest.raises(StreamingQueryException, match=crash_point):
                run_available_now(writer)
        run_available_now(writer)


@pytest.fixture(scope="module")
def troubled_runs(request, spark, messy_shop, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_case(job):
        feeds, table_or_reader, sql_name = JOBS[job]
        store = CrashingStore(spark, str(root / sql_name / "store"))
        input_dirs = {feed: root / sql_name / feed.name for feed in feeds}
        for input_dir in input_dirs.values():
            input_dir.mkdir(parents=True)
        if job is trends.track_department_demand:
            job = partial(job, products=read_lake_star(spark, messy_shop).products)
        for batch_id, crash_point in enumerate(CRASH_POINTS):
            # The recorded messages are shuffled, so every batch mixes old and new versions.
            for feed, input_dir in input_dirs.items():
                messages = pq.read_table(f"{messy_shop}/{feed.name}.parquet")
                pq.write_table(
                    messages[batch_id :: len(CRASH_POINTS)],
                    input_dir / f"{batch_id}.parquet",
                )
            streams = [
                read_feed_stream(spark, str(input_dir), feed)
                for feed, input_dir in input_dirs.items()
            ]
            store.survive(crash_point, job(store, *streams))
            with store.change() as transaction:
                for table_name in list(transaction.tables):
                    transaction.compact(table_name)
        result_df = (
            table_or_reader(store.latest())
            if callable(table_or_reader)
            else store.read(table_or_reader)
        )
        expected_sql = load_sql(f"streaming/{sql_name}")
        columns = run_sql(expected_sql, messy_shop).column_names
        assert_matches_sql(result_df.select(columns), expected_sql, messy_shop)
        if table_or_reader == live_lines.LINE_MESSAGES:
            incomplete_rows = fetch_sql_rows(
                "FROM line_feed EXCEPT ALL FROM line_messages", messy_shop
            )
            assert to_multiset(store.read(live_lines.LINE_QUARANTINE)) == to_multiset(
                incomplete_rows
            )

    yield from start_cases(request, run_case)


@pytest.mark.parametrize("job", JOBS)
def test_crashes_restarts_and_compaction_do_not_change_the_result(
    troubled_runs, request, job
):
    troubled_runs[request.node.name].result()


def make_feed_batch(feed, batch_id, size=40):
    """Build a batch of single-line orders from new users, plus updates to two earlier orders."""
    order_ids = [
        *range(batch_id * size, (batch_id + 1) * size),
        0,
        max(0, batch_id - 1) * size + 1,
    ]
    rows = [
        order(n, n) if feed is ORDER_FEED else (n, n % 5, 1, batch_id % 2)
        for n in order_ids
    ]
    messages = [
        make_message(batch_id * 100 + n, batch_id / 60, row)
        for n, row in enumerate(rows)
    ]
    return pa.table(list(zip(*messages)), SCHEMAS[feed.name])


@pytest.fixture(scope="module")
def long_days(request, spark, messy_shop, tmp_path_factory):
    root = tmp_path_factory.mktemp("days")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)

    def run_case(job):
        feeds, _, name = JOBS[job]
        for feed in feeds:
            (root / name / feed.name).mkdir(parents=True)
        if job is trends.track_department_demand:
            job = partial(job, products=read_lake_star(session, messy_shop).products)
        streams = [
            read_feed_stream(session, str(root / name / feed.name), feed)
            for feed in feeds
        ]
        writer = job(TableStore(session, str(root / name / "store")), *streams)
        rows_per_batch = []
        for batch_id in range(20):
            for feed in feeds:
                pq.write_table(
                    make_feed_batch(feed, batch_id),
                    root / name / feed.name / f"{batch_id}",
                )
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            metrics = measure_job_group(session, query.runId)
            rows_per_batch.append(metrics.read + metrics.written)
        assert (
            0 < sum(rows_per_batch[12:]) <= 1.2 * sum(rows_per_batch[4:12])
        ), rows_per_batch

    yield from start_cases(request, run_case)


@pytest.mark.parametrize("job", JOBS)
def test_batch_io_does_not_grow_within_a_day(long_days, request, job):
    long_days[request.node.name].result()


def test_files_are_ingested_exactly_once_despite_crashes(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    lake_path = str(tmp_path / "lake")
    raw_store = CrashingStore(spark, f"{lake_path}/raw")
    monkeypatch.setattr(arrivals, "raw_zone", lambda *_: raw_store)
    for batch_id, crash_point in enumerate(CRASH_POINTS):
        # Synthetic files: a valid one with an old mtime and a malformed one with a non-numeric ID.
        csv_rows = {"sound": f"{batch_id},tea", "damaged": "one,tea"}
        write_files(
            landing_dir / str(batch_id),
            {
                f"{name}/aisles.csv": f"aisle_id,aisle\n{row}\n"
                for name, row in csv_rows.items()
            },
        )
        os.utime(landing_dir / str(batch_id) / "sound" / "aisles.csv", (1, 1))
        raw_store.survive(
            crash_point, arrivals.ingest_arrivals(spark, str(landing_dir), lake_path)
        )
    assert to_multiset(Lake(spark, lake_path).read(AISLES)) == to_multiset(
        [(0, "tea"), (1, "tea"), (2, "tea")]
    )
    assert to_multiset(arrivals.arrival_summary(spark, lake_path)) == to_multiset(
        [("aisles", 3, 3, 3)]
    )
