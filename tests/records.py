"""Builders for small change-record tables written by the tests themselves.

Every name, amount and time below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from changemart.schemas import RECORD_SCHEMA

PREFIX = "shopdb.public"
EPOCH = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def ms(seconds: float) -> int:
    return int(round((EPOCH.timestamp() + seconds) * 1000))


def iso(seconds: float) -> str:
    return (EPOCH + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def change(
    entity: str,
    key: int,
    op: str,
    t: float,
    after: dict | None,
    lsn: int | None = 1,
    offset: int = 0,
    partition: int = 0,
    capture_lag_ms: int = 100,
) -> tuple:
    """One landed change record: (key, value, topic, partition, offset, timestamp)."""
    id_field = {"customers": "customer_id", "products": "product_id", "orders": "order_id"}.get(
        entity, "order_item_id"
    )
    source = {"version": "2.6.2.Final", "connector": "postgresql", "name": "shopdb", "ts_ms": ms(t),
              "snapshot": "true" if op == "r" else "false", "db": "shop", "schema": "public",
              "table": entity, "txId": 7, "lsn": lsn, "xmin": None}
    value = {"before": None if op != "d" else {id_field: key}, "after": after, "source": source,
             "transaction": None, "op": op, "ts_ms": ms(t) + capture_lag_ms}
    arrival = EPOCH + dt.timedelta(seconds=t, milliseconds=capture_lag_ms + 5)
    return (json.dumps({id_field: key}), json.dumps(value), f"{PREFIX}.{entity}", partition, offset,
            arrival.replace(tzinfo=None))


def order_after(order_id: int, customer_id: int, status: str | None, amount: str, t: float = 0.0) -> dict:
    return {"order_id": order_id, "customer_id": customer_id, "order_date": iso(t), "status": status,
            "total_amount": amount, "created_at": iso(t), "updated_at": iso(t)}


def heartbeat(t: float, offset: int) -> tuple:
    arrival = (EPOCH + dt.timedelta(seconds=t, milliseconds=20)).replace(tzinfo=None)
    return ('{"serverName":"shopdb"}', json.dumps({"ts_ms": ms(t)}), "shopdb.heartbeat", 0, offset, arrival)


def write_table(spark, folder: str, name: str, rows: list[tuple], schema=RECORD_SCHEMA) -> str:
    """Write rows as one more file of the table ``<folder>/<name>.parquet``."""
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    return path


def new_folder(tmp_path) -> str:
    folder = os.path.join(str(tmp_path), uuid.uuid4().hex)
    os.makedirs(folder)
    return folder
