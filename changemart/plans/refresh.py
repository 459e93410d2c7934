"""Checked layer builds: the declared check suites and the gated scheduled refresh."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from changemart.operators.quality import run_checks
from changemart.plans.checks import LAYER_CHECKS, delete_aware
from changemart.plans.layers import LAYERS, build_layer, write_layer
from changemart.session import dataset_folder, new_run_folder, use_utc
from changemart.tables.publish import VersionedTables

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def _written_layers(spark: SparkSession, data_dir: str, layers: tuple[str, ...], folder: str):
    tables: dict[str, DataFrame] = {}
    for layer in layers:
        built = build_layer(layer, spark, data_dir, tables)
        tables.update(write_layer(spark, built, f"{folder}/{layer}", with_layout=False))
    return tables


def _checks_report(spark: SparkSession, data_dir: str, layers: tuple[str, ...], tolerate_deletes: bool):
    use_utc(spark)
    needed = LAYERS[: max(LAYERS.index(layer) for layer in layers) + 1]
    tables = _written_layers(spark, data_dir, needed, new_run_folder(spark, "checks"))
    checks = [c for layer in layers for c in LAYER_CHECKS[layer]()]
    if tolerate_deletes:
        checks = delete_aware(checks)
    return run_checks(tables, checks)


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 declared staging checks, failures per check."""
    return _checks_report(spark, data_dir, ("staging",), False)


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26 declared current-state and history checks."""
    return _checks_report(spark, data_dir, ("silver",), False)


def gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 43 declared star-schema and calendar checks."""
    return _checks_report(spark, data_dir, ("gold",), False)


def delete_aware_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 94 checks in the variant that tolerates deletes."""
    return _checks_report(spark, data_dir, LAYERS, True)


def _build_and_check(spark, data_dir, layer, store, upstream, tolerate_deletes, ingested_at=None):
    version = store.new_version()
    built = build_layer(layer, spark, data_dir, upstream, ingested_at=ingested_at)
    written = write_layer(spark, built, store.version_path(version))
    checks = LAYER_CHECKS[layer]()
    if tolerate_deletes:
        checks = delete_aware(checks)
    rows = run_checks({**upstream, **written}, checks).collect()
    return version, written, rows


def gated_refresh_into(
    spark: SparkSession,
    data_dir: str,
    output_root: str,
    retry_delay_s: float = 60.0,
    tolerate_deletes: bool = True,
    ingested_at=None,
) -> DataFrame:
    """Build, check and publish staging, Silver and Gold in order.

    Each layer is written in full as a new version beside the published one and
    checked there; only when all its checks pass is it published (readers switch
    in one step). A layer that raises or fails a check is built and checked once
    more after ``retry_delay_s``: the change history keeps growing while the
    streams run, and its sinks commit independently, so a child seen before its
    parent can pass a minute later. If it fails again, later layers are neither
    built nor checked, and every published layer stays as it was. Returns one
    report row per check run (the last attempt's, for a retried layer).
    ``ingested_at`` fixes the processing-time columns of every layer.
    """
    use_utc(spark)
    reports: list[tuple] = []
    upstream: dict[str, DataFrame] = {}
    for layer in LAYERS:
        store = VersionedTables(spark, f"{output_root}/{layer}")
        try:
            version, written, rows = _build_and_check(
                spark, data_dir, layer, store, upstream, tolerate_deletes, ingested_at
            )
            failed = not all(r.passed for r in rows)
        except Exception:
            failed, rows = True, None
        if failed:
            time.sleep(retry_delay_s)
            version, written, rows = _build_and_check(
                spark, data_dir, layer, store, upstream, tolerate_deletes, ingested_at
            )
        reports += [(layer, r.model, r.check_name, r.column_name, r.failures, r.passed) for r in rows]
        if not all(r.passed for r in rows):
            break
        store.publish(version)
        upstream.update(written)
    return spark.createDataFrame(reports, REPORT_SCHEMA)


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled build; replaces the layers that earlier runs published from the same data folder."""
    return gated_refresh_into(spark, data_dir, dataset_folder(spark, "refresh", data_dir))


def published_layer(spark: SparkSession, output_root: str, layer: str) -> dict[str, DataFrame]:
    """The tables of a layer as last published by a gated build into ``output_root``."""
    from changemart.plans.layers import LAYER_MODELS

    store = VersionedTables(spark, f"{output_root}/{layer}")
    return {name: store.read(name) for name in LAYER_MODELS[layer]}


def published_model(spark: SparkSession, output_root: str):
    """The semantic model over the published star schema.

    Reports built on it scan the partitioned, clustered Gold tables, so a
    filter on the order date prunes whole daily partitions.
    """
    from changemart.plans.semantic import retail_model

    use_utc(spark)
    gold = published_layer(spark, output_root, "gold")
    return retail_model(gold["fct_orders"], gold["fct_order_items"], gold["dim_customers"], gold["dim_products"])
