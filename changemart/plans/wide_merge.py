"""The wide reporting table, brought up to date with new changes of all four sources.

A row joins a line with its order, customer and product, so one changed product name
concerns every line sold of it. The merge finds those lines by their ids, joins only them
again, and writes the buckets in which a row comes out differently.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemart.plans import gold
from changemart.plans.build import RetailBuild
from changemart.plans.merge_jobs import DEFAULT_CUTOFF
from changemart.plans.silver import current_rows
from changemart.schemas import ENTITIES
from changemart.session import new_run_folder
from changemart.tables.keyed import KeyedTable, Places
from changemart.tables.latest import LatestEvents, Merge

INGEST_TIMES = ("order_ingested_at", "line_item_ingested_at")
LINE = "order_item_id"
#: Columns of the merged table that the report has.
REPORTED = ("order_id", "order_status", "total_amount", "line_amount")


class WideOrderItems:
    """The published wide table below ``root``, and the latest events of its four sources.

    ``buckets`` is that of the stored tables, see :class:`KeyedTable`.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root = spark, root.rstrip("/")
        self.events = {name: LatestEvents(spark, f"{self.root}/{name}", spec.key, buckets) for name, spec in ENTITIES.items()}
        self.lines = KeyedTable(spark, f"{self.root}/wide_order_items", LINE, buckets)

    def merge(self, staged: dict[str, DataFrame]) -> DataFrame:
        """Merge staged changes, by source, and publish the table; one row per line that changed.

        ``action`` is insert (in the table only after the merge), delete (only before) or update (both, and any
        column but the ingestion times differs). The table is published before the sources' latest
        events: if a merge stops in between, the next one finds the same changes again.
        """
        with ThreadPoolExecutor(len(self.events)) as pool:  # the sources' jobs share the cluster
            merges = dict(zip(self.events, pool.map(lambda name: self.events[name].prepare(staged[name]), self.events)))
        current = {}
        for name, store in self.events.items():
            latest = store.read(staged[name].schema, merges[name].places)
            current[name] = current_rows(latest.filter(~F.col("is_deleted")), name)

        places = self.lines.places()
        if not any(places.values()):  # the first build: all lines are new
            wide = wide_rows(current, current["order_items"])
            filled = self.lines.fill(wide, places)
            self._publish(filled, merges)
            return self.lines.read(wide.schema, filled).select(LINE, F.lit("insert").alias("action"), *REPORTED)

        scratch = f"{self.root}/changes/{uuid.uuid4().hex}"
        keys = {name: merge.changed.select(f"new.{ENTITIES[name].key}") for name, merge in merges.items()}
        concerned_lines(current, keys).write.parquet(f"{scratch}/concerned")
        concerned = self.spark.read.parquet(f"{scratch}/concerned")

        wide = wide_rows(current, current["order_items"].join(concerned, LINE, "left_semi"))
        before = self.lines.read(wide.schema, places).join(concerned, LINE, "left_semi")
        side = lambda rows, name: rows.select(LINE, F.struct(*wide.columns).alias(name))
        compared = [c for c in wide.columns if c not in INGEST_TIMES]
        content = lambda name: F.when(F.col(name).isNotNull(), F.struct(*(F.col(name)[c] for c in compared)))
        action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
        (
            side(wide, "new").join(side(before, "old"), LINE, "full")
            .filter(~content("new").eqNullSafe(content("old")))
            .select(LINE, self.lines.bucket_of(places).alias("bucket"), "new", action.alias("action"))
            .write.parquet(f"{scratch}/changed")
        )
        changed = self.spark.read.parquet(f"{scratch}/changed")

        self._publish(self.lines.replace(changed, wide.schema, places), merges)
        return changed.select(LINE, "action", *(f"new.{c}" for c in REPORTED))

    def _publish(self, lines: Places, merges: dict[str, Merge]) -> None:
        self.lines.publish(lines)
        for name, store in self.events.items():
            store.publish(merges[name].places)


def wide_rows(current: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """The wide table's rows of ``lines``, given the current rows of every source."""
    return gold.wide_order_items_analytics(
        lines, gold.fct_orders(current["orders"]), gold.dim_customers(current["customers"]), gold.dim_products(current["products"])
    )


def concerned_lines(current: dict[str, DataFrame], changed: dict[str, DataFrame]) -> DataFrame:
    """Ids of all lines whose wide row may differ, given the current rows and the changed keys of every source."""
    of_customers = current["orders"].join(changed["customers"], "customer_id", "left_semi").select("order_id")
    orders = changed["orders"].union(of_customers).distinct()
    lines = current["order_items"]
    of_orders = lines.join(orders, "order_id", "left_semi").select(LINE)
    of_products = lines.join(changed["products"], "product_id", "left_semi").select(LINE)
    return changed["order_items"].union(of_orders).union(of_products).distinct()


def merge_wide_order_items(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Publish the wide table as of ``cutoff`` (arrival time), merge what arrived later, and report what changed."""
    build = RetailBuild(spark, data_dir)
    staged = {name: build.staged(name, drop_copies=False) for name in ENTITIES}
    table = WideOrderItems(spark, new_run_folder(spark, "wide_order_items"))
    arrived_before = F.col("kafka_timestamp") <= F.lit(cutoff).cast("timestamp")
    table.merge({name: rows.filter(arrived_before) for name, rows in staged.items()})
    return table.merge({name: rows.filter(~arrived_before) for name, rows in staged.items()})
