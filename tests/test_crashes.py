"""Crash recovery tests for the CDC streams, with a failure injected into each write."""

import itertools

import pytest

from eventpulse.session import materialize
from eventpulse.sources.recorded import read_changes
from eventpulse.sources.warehouse import Warehouse
from eventpulse.streaming import order_state
from tests.support import (
    assert_results_equal,
    utc_time,
    make_change,
    run_reference_query,
    order,
)


class SimulatedCrash(Exception):
    pass


def inject_write_failure(patch, write_index: int) -> None:
    """Fail write ``write_index`` midway: after a partial append or after clearing partitions."""
    write_counter = itertools.count()
    append = Warehouse.append
    replace = Warehouse.replace_partitions

    def append_or_fail(warehouse, table, df):
        if next(write_counter) != write_index:
            return append(warehouse, table, df)
        append(warehouse, table, df.filter("change_seq % 2 = 0"))
        raise SimulatedCrash

    def replace_or_fail(warehouse, table, df, **options):
        if next(write_counter) != write_index:
            return replace(warehouse, table, df, **options)
        for (partition,) in df.select(table.partitioning.value()).distinct().collect():
            warehouse.empty_partition(table, partition)
        raise SimulatedCrash

    patch.setattr(Warehouse, "append", append_or_fail)
    patch.setattr(Warehouse, "replace_partitions", replace_or_fail)


@pytest.mark.parametrize(
    "name, write, read, writes",
    [
        (
            "order_changes_upsert",
            order_state.write_order_states,
            order_state.current_orders,
            3,
        ),
        (
            "net_revenue_stream",
            order_state.write_net_revenue,
            order_state.net_revenue,
            4,
        ),
    ],
)
def test_batch_retry_is_idempotent_after_any_write_failure(
    spark, awkward, warehouse, monkeypatch, name, write, read, writes
):
    monkeypatch.setattr(order_state, "FOLD_EVERY", 1)
    changes = materialize(read_changes(spark, awkward))
    first_batch, *remaining_batches = (
        changes.filter(f"pmod(hash(change_seq), {writes + 1}) = {n}")
        for n in range(writes + 1)
    )
    write(warehouse, first_batch, 0)
    for index, batch in enumerate(remaining_batches):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_write_failure(patch, index)
            write(warehouse, batch, index + 1)
        write(warehouse, batch, index + 1)
    assert_results_equal(read(warehouse), run_reference_query(name, awkward))


def test_single_change_appends_one_row_and_compaction_keeps_one_per_order(
    spark, folder, warehouse
):
    states = order_state.ORDER_STATES
    folder.add(
        "order_changes",
        [
            make_change(n, "u", order(utc_time("01:00")), f"ORD-{n % 50}")
            for n in range(101)
        ],
    )
    changes = read_changes(spark, folder.path)
    order_state.write_order_states(warehouse, changes.filter("change_seq < 50"))
    order_state.write_order_states(warehouse, changes.filter("change_seq < 100"))
    states.fold(warehouse)
    compacted_files = warehouse.scan(states.settled).inputFiles()
    assert states.versions(warehouse).count() == 50

    order_state.write_order_states(warehouse, changes.filter("change_seq = 100"))
    assert warehouse.scan(states.settled).inputFiles() == compacted_files
    assert warehouse.read(states.recent).count() == 1
