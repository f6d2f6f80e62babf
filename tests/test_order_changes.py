"""Jobs over the change log, with timelines made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

from feedwork.operators.orders import ORDER_RECORD_FIELDS
from feedwork.plans import order_changes
from feedwork.schemas import OMS_ORDER_CHANGES, OMS_ORDERS

from conftest import rows

T0 = dt.datetime(2026, 3, 2)
NAMES = [name for name, _ in ORDER_RECORD_FIELDS]


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def order(id, minutes, state, **fields):
    return tuple((fields | {"id": id, "order_sn": f"SN{id}", "order_status": state}).get(name) for name in NAMES) + (T0, at(minutes))


def change(change_id, op, id, minutes, state=None, **fields):
    return (change_id, op, *order(id, minutes, state, **fields), at(minutes))


# Order 1 ends as deleted, 2 comes back after its deletion, 3 is only stored,
# 4 is new and was never stored, 5's only change is older than the order.
STORED = [order(1, 0, "new", status=1), order(2, 10, "new"), order(3, 0, None), order(5, 30, "paid", source_id=7)]
LOG = [
    change(1, "update", 1, 5, "new"), change(2, "update", 1, 10, "paid"), change(3, "delete", 1, 20),
    change(4, "update", 2, 10, "open"), change(5, "delete", 2, 15), change(6, "delete", 2, 16), change(7, "update", 2, 20, "open", status=4),
    change(8, "insert", 4, 1, None), change(9, "Delete", 4, 2, None), change(10, "update", 4, 3, "sent"), change(11, "update", 4, 3, "done"),
    change(12, "delete", 5, 20),
]


def write(spark, folder, stored, log, name="log"):
    spark.createDataFrame(stored, OMS_ORDERS).coalesce(1).write.mode("overwrite").parquet(f"{folder}/oms_orders.parquet")
    spark.createDataFrame(log, OMS_ORDER_CHANGES).coalesce(1).write.mode("append").parquet(f"{folder}/oms_order_changes.parquet")


def test_copy_is_the_same_however_changes_arrive(spark, scratch, monkeypatch):
    monkeypatch.setattr(order_changes, "FILES_PER_TRIGGER", 1)
    want = [(2, "open", 4, at(20)), (3, None, 0, at(0)), (4, "done", 0, at(3)), (5, "paid", 0, at(30))]
    for seed in (1, 2):
        folder, root = os.path.join(scratch, f"t{seed}"), os.path.join(scratch, f"run{seed}")
        log = LOG + LOG[:4]
        random.Random(seed).shuffle(log)
        for part in (log[:6], log[6:11], log[11:]):  # stopped and started again after each
            write(spark, folder, STORED, part)
            copy = order_changes.order_change_sync(spark, folder, root)
        assert rows(copy, "id", "order_status", "status", "updated_at") == want
        assert copy.columns == [*NAMES, "updated_at"]
        assert {r["source_id"] for r in copy.collect()} == {0, 7}


def test_copy_survives_compaction(spark, scratch):
    copy = order_changes.OrderCopy(spark, scratch, compact_every=1)
    copy.start_from(spark.createDataFrame(STORED, OMS_ORDERS))
    copy.start_from(spark.createDataFrame(STORED[:1], OMS_ORDERS))  # loaded once only
    for i, c in enumerate(reversed(LOG)):
        copy(spark.createDataFrame([c], OMS_ORDER_CHANGES), i)
        if i == 2:
            assert rows(copy.table(), "id") == [(1,), (2,), (3,), (4,), (5,)]
    assert rows(copy.table(), "id", "order_status") == [(2, "open"), (3, None), (4, "done"), (5, "paid")]


def test_status_timelines(spark, scratch):
    write(spark, scratch, STORED, LOG + LOG)
    want = [
        (1, "new", at(0), at(10)), (1, "paid", at(10), at(20)),
        (2, "open", at(10), at(15)), (2, "open", at(20), None),
        (3, None, at(0), None), (4, "done", at(3), None), (4, None, at(1), at(3)), (5, "paid", at(30), None),
    ]
    for size in (1, 1_000_000):
        got = order_changes.order_status_history(spark, scratch, rows_per_bucket=size)
        assert rows(got, "id", "order_status", "valid_from", "valid_to") == want


def test_status_steps(spark, scratch):
    more = [order(i, 0, "new") for i in (11, 12)]
    write(spark, scratch, STORED + more, LOG + [change(20, "update", 11, 1, "paid"), change(21, "update", 12, 4, "paid")])
    got = order_changes.order_status_flow(spark, scratch, rows_per_bucket=1)
    assert rows(got, "from_status", "to_status", "steps", "median_wait_s") == [("new", "paid", 3, 240.0), (None, "done", 1, 120.0)]
    one_less = order_changes.order_status_flow(spark, scratch)
    assert rows(one_less) == rows(got)


def test_audit_of_a_stored_copy(spark, scratch):
    write(spark, scratch, STORED, LOG + LOG[-3:])
    got = order_changes.order_copy_audit(spark, scratch)
    assert rows(got, "id", "finding", "field", "stored", "logged") == [
        (1, "deleted", None, None, None), (2, "changed", "order_status", "new", "open"),
        (2, "changed", "status", "0", "4"), (4, "missing", None, None, None)]


def test_no_orders_and_no_changes(spark, scratch):
    write(spark, scratch, [], [])
    for job in (order_changes.order_change_sync, order_changes.order_status_history, order_changes.order_status_flow,
                order_changes.order_copy_audit):
        assert job(spark, scratch).count() == 0
