"""Test streaming queries with controlled arrival order and micro-batches replayed after a crash."""

from datetime import timedelta
from functools import partial

import pytest

from tenantsync.sources.catalog import TableSpec
from tenantsync.sources.mapping import Target
from tenantsync.streaming import feeds, landing, monitors, parent_wait
from tenantsync.streaming.replay import replay
from tests.helpers import as_if_large, collect_multiset, day, create_df, values
from tests.shop import CLICK_SCHEMA, CLICKS

EVENT_SCHEMA = "tenant string, id int, parent int, created_at timestamp_ntz, committed_at timestamp_ntz"


@pytest.fixture(autouse=True)
def every_batch_comes_twice(monkeypatch):
    """Process each micro-batch twice to simulate a crash between its writes and its checkpoint."""

    def for_each_batch_twice(stream, checkpoint, write, **options):
        return feeds.for_each_batch(
            stream,
            checkpoint,
            lambda *args: [write(*args) for _ in range(2)],
            **options,
        )

    for module in (landing, monitors, parent_wait):
        monkeypatch.setattr(module, "for_each_batch", for_each_batch_twice)


@pytest.fixture
def deliver(spark, tmp_path):
    """Add one file to each feed, and run the stream from its checkpoint until it has caught up."""

    def append_and_process(start_query, *batches):
        feed_dirs = [str(tmp_path / f"feed{index}") for index in range(len(batches))]
        for feed_dir, rows in zip(feed_dirs, batches, strict=True):
            create_df(spark, EVENT_SCHEMA, *rows).write.mode("append").parquet(feed_dir)
        query = start_query(
            *(feeds.read_feed(spark, feed_dir, EVENT_SCHEMA) for feed_dir in feed_dirs)
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    return append_and_process


def make_event(event_id, commit_day, parent=None):
    return "a", event_id, parent, day(1), day(commit_day)


def test_late_redelivered_row_is_deduplicated(spark, warehouse, deliver):
    table = TableSpec.of(create_df(spark, EVENT_SCHEMA), "sales", "events").keyed_by(
        ["id"]
    )
    start_query = partial(landing.start_appending, warehouse, table)
    deliver(start_query, [make_event(1, 1), make_event(1, 1), make_event(2, 30)])
    deliver(start_query, [make_event(1, 1), make_event(3, 2)])
    assert values(warehouse.landing(table).read(), "id") == ["1", "2", "3"]


def test_batch_is_read_once_unless_landing_table_is_much_larger(
    spark, warehouse, tmp_path
):
    def measure_reads_per_row(ids):
        clicks_df = create_df(
            spark, CLICK_SCHEMA, *(("a", click_id, None) for click_id in ids)
        )
        clicks_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        query = landing.start_appending(
            warehouse,
            CLICKS,
            feeds.read_feed(spark, str(tmp_path / "feed"), CLICK_SCHEMA),
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return sum(progress.numInputRows for progress in query.recentProgress) / len(
            ids
        )

    with as_if_large():
        assert measure_reads_per_row([None, *range(10_000)]) == 1
        assert measure_reads_per_row([None, None, 5, 5, *range(9_000, 20_000)]) == 1
        assert measure_reads_per_row([None, 5, 20_000, 20_000]) > 1
    landed_counts = collect_multiset(warehouse.landing(CLICKS).read(), "id")
    assert landed_counts == {(str(click_id),): 1 for click_id in range(20_001)} | {
        (None,): 3
    }


def test_unknown_batch_size_is_estimated_as_zero(spark):
    assert (
        feeds.estimate_batch_bytes(
            spark.createDataFrame(spark.sparkContext.emptyRDD(), EVENT_SCHEMA).select(
                "id"
            )
        )
        == 0
    )


def test_hourly_counts_resume_after_restart(warehouse, deliver):
    counts_table = warehouse.derived("counts")
    start_query = partial(
        monitors.start_load_monitor,
        counts_table,
        warehouse.checkpoint("counts"),
        timedelta(days=1),
    )
    deliver(start_query, [make_event(1, 2), make_event(2, 30)])
    deliver(start_query, [make_event(3, 3)])
    assert collect_multiset(counts_table.read()) == {("a", day(1), 3, 2, day(30)): 1}


def test_late_row_merges_two_session_windows(warehouse, deliver):
    sessions_table = warehouse.derived("spells")
    start_query = partial(
        monitors.start_spell_tracker,
        sessions_table,
        warehouse.checkpoint("spells"),
        timedelta(days=1),
    )
    deliver(start_query, [make_event(1, 1), make_event(2, 3)])
    assert sessions_table.read().count() == 2
    deliver(start_query, [make_event(3, 2)])
    assert collect_multiset(sessions_table.read()) == {("a", day(1), day(3), 3): 1}


def test_child_rows_are_reevaluated_when_earlier_parent_version_arrives(
    warehouse, deliver
):
    buffer = parent_wait.ParentChildBuffer.stored_in(
        warehouse, "wait", "parent", timedelta(days=1)
    )
    children = [
        make_event(1, 5, parent=7),
        make_event(2, 3, parent=7),
        make_event(3, 1, parent=7),
        make_event(4, 1),
    ]
    deliver(buffer.start, children, [make_event(7, 6)])
    assert (values(buffer.released(), "id"), values(buffer.orphans(), "id")) == (
        [1],
        [2, 3],
    )
    deliver(buffer.start, children[:1], [make_event(7, 4)])
    assert collect_multiset(buffer.released(), "id", "outcome", "released_at") == {
        (1, "ready", day(5)): 1,
        (2, "waited", day(4)): 1,
    }
    assert collect_multiset(buffer.orphans(), "id", "released_at") == {(3, None): 1}


def test_each_physician_is_routed_to_exactly_one_output(spark, warehouse, awkward_dir):
    physicians_df, facilities_df = (
        spark.read.parquet(f"{awkward_dir}/{name}.parquet")
        for name in ("physician", "facility")
    )
    flat_table = warehouse.derived("flat")
    unmatched_table = warehouse.derived("unmatched")
    start_query = partial(
        landing.start_flattening,
        facilities_df,
        flat_table,
        unmatched_table,
        warehouse.checkpoint("flat"),
    )
    replay([physicians_df], start_query, deliveries=2, restart_after=1)
    assert collect_multiset(flat_table.read(), "tenant", "id") + collect_multiset(
        unmatched_table.read(), "tenant", "id"
    ) == collect_multiset(physicians_df, "tenant", "id")
    assert not unmatched_table.read().isEmpty()


def test_stream_with_new_checkpoint_is_not_treated_as_replay(spark, warehouse):
    for index, raw_uuid in enumerate(("a" * 32, "b" * 32)):
        landed_df = create_df(
            spark, "tenant string, id string", ("a", raw_uuid), ("a", "malformed")
        )
        consolidated_table = warehouse.consolidated(
            Target("insight", "ref"), TableSpec.of(landed_df, "ref", "codes", ["id"])
        )
        start_query = partial(
            landing.start_consolidating,
            consolidated_table,
            warehouse.checkpoint(f"codes{index}"),
        )
        replay([landed_df], start_query, deliveries=1)
    assert values(consolidated_table.read_as_text(), "id") == ["A" * 32, "B" * 32]
    assert values(consolidated_table.quarantine.read(), "id") == ["malformed"]
