"""Current state and status timelines against a plain Python replay of random histories.

The histories are generated for the test from a fixed seed: random statuses in
odd spellings, ties in commit time, NULL log positions, landed copies, deletes
and re-inserts.
"""

from __future__ import annotations

import random

import pytest

from changemart.plans import jobs
from tests.records import change, new_folder, order_after, write_table

STATUSES = ["PENDING", " pending ", "Placed", "PROCESSING", "shipped", "DELIVERED", "CANCELLED", None, "ON_HOLD"]


def _norm(status):
    if status is None:
        return None
    s = status.strip().upper()
    return "PLACED" if s == "PENDING" else s


def _histories(seed: int = 7, keys: int = 150):
    rng = random.Random(seed)
    records, offset = [], 0
    for key in range(1, keys + 1):
        t = 0.0
        for _ in range(rng.randint(1, 7)):
            t += rng.choice([0, 0, 1.5, 30, 600])
            op = rng.choice(["c", "u", "u", "u", "d", "r"])
            status = rng.choice(STATUSES)
            lsn = None if rng.random() < 0.1 else rng.randint(1, 5)
            after = None if op == "d" else order_after(key, 7, status, "1.00")
            rec = change("orders", key, op, t, after, lsn=lsn, offset=offset, partition=key % 3)
            records.append(rec)
            if rng.random() < 0.1:
                records.append(rec)
            offset += 1
    rng.shuffle(records)
    return records


def _events(records):
    import json

    seen = {}
    for key_json, value, topic, partition, offset, _ in records:
        seen[(topic, partition, offset)] = (json.loads(key_json)["order_id"], json.loads(value), offset, partition)
    out = {}
    for key, env, offset, partition in seen.values():
        lsn = env["source"]["lsn"]
        order = (env["source"]["ts_ms"], -1 if lsn is None else lsn, offset, partition)
        status = None if env["after"] is None else env["after"]["status"]
        out.setdefault(key, []).append((order, env["op"], status))
    return {k: sorted(v) for k, v in out.items()}


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    records = _histories()
    folder = new_folder(tmp_path_factory.mktemp("replay"))
    write_table(spark, folder, "change_records", records)
    return folder, _events(records)


def test_current_state_equals_replay(spark, history):
    folder, events = history
    want = {}
    for key, evs in events.items():
        _, op, status = evs[-1]
        if op != "d":
            want[key] = _norm(status)
    got = {r.order_id: r.status for r in jobs.orders_current(spark, folder).collect()}
    assert got == want


def test_timeline_equals_replay(spark, history):
    folder, events = history
    want = set()
    for key, evs in events.items():
        prev, seq, kept_prev = None, 0, None
        for i, (order, op, status) in enumerate(evs):
            value = "DELETED" if op == "d" else _norm(status)
            # The rule compares without NULL-safety: a NULL status never differs from anything.
            if i == 0 or prev is None or (value is not None and prev != value):
                seq += 1
                kind = "initial_state" if kept_prev is None else ("deletion" if op == "d" else "status_change")
                want.add((key, seq, kept_prev, value, kind))
                kept_prev = value
            prev = value
    rows = jobs.order_status_history(spark, folder).collect()
    got = {(r.order_id, r.transition_sequence, r.previous_status, r.order_status, r.transition_type) for r in rows}
    assert len(rows) == len(got)
    assert got == want
