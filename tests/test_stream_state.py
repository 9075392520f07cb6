"""Test state store provider selection for replayed streams."""

from __future__ import annotations

from basketry.schemas import LINE_FEED, ORDER_FEED
from basketry.sqltext import load_sql
from basketry.streaming import runner
from basketry.streaming.live_orders import line_matches, match_lines_to_orders
from tests.comparing import assert_matches_sql

HEAP_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


def test_large_feed_uses_rocksdb_state_store(spark, messy_shop, monkeypatch):
    session = spark.newSession()
    session.conf.unset(runner.STATE_STORE_SETTING)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    # Reuse this session, as a new one would inherit the state store provider from the test configuration.
    monkeypatch.setattr(session, "newSession", lambda: session)
    monkeypatch.setattr(runner, "MOST_MESSAGES_IN_MEMORY", 10)
    store = runner.replay(
        session, messy_shop, match_lines_to_orders, LINE_FEED, ORDER_FEED
    )
    assert "RocksDB" in store.spark.conf.get(runner.STATE_STORE_SETTING)
    assert_matches_sql(
        line_matches(store.latest()), load_sql("streaming/line_matches"), messy_shop
    )


def test_configured_state_store_is_not_overridden(spark, configure):
    configure(runner.STATE_STORE_SETTING, HEAP_STATE_STORE_PROVIDER)
    assert (
        runner.session_for_state(spark, 10**9).conf.get(runner.STATE_STORE_SETTING)
        == HEAP_STATE_STORE_PROVIDER
    )
