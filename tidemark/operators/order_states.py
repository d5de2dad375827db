"""The state of orders after their actions, whatever order these arrived in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What each accepted action makes of an order.
STATES = {"order": "ordered", "pay": "paid", "ship": "shipped", "cancel": "cancelled"}


def actions_per_order(events: DataFrame) -> DataFrame:
    """The actions of each order as one array, from a table or a stream. An order has few of them."""
    return events.groupBy("order_id").agg(F.collect_list(F.struct("event_ts", "event_id", "action")).alias("actions"))


def _first(actions: Column, kinds: tuple[str, ...], after: Column | None = None) -> Column:
    """The earliest action of the given kinds, later than ``after``; null if there is none."""
    def fits(a: Column) -> Column:
        return a["action"].isin(*kinds) if after is None else a["action"].isin(*kinds) & (a > after)
    return F.array_min(F.filter(actions, fits))


def order_states(orders: DataFrame) -> DataFrame:
    """State of each order of ``actions_per_order``, with its ``accepted`` and ``rejected`` actions counted.

    'order' begins an order, 'pay' and 'ship' follow in turn, and 'cancel' ends one that is
    ordered or paid. An order never returns to an earlier state, so each accepted action is
    the earliest fitting one after the accepted one before it. All others are
    rejected: they are listed in ``rejected_actions`` and change nothing.
    """
    steps = orders.withColumn("begun", _first(F.col("actions"), ("order",)))
    steps = steps.withColumn("moved", _first(F.col("actions"), ("pay", "cancel"), F.col("begun")))
    steps = steps.withColumn("ended", F.when(
        F.col("moved.action") == "pay", _first(F.col("actions"), ("ship", "cancel"), F.col("moved"))))
    steps = steps.withColumn("taken", F.array_compact(F.array("begun", "moved", "ended")))
    places = F.transform("taken", lambda a: F.array_position(F.col("actions"), a))
    last = F.coalesce("ended", "moved", "begun")
    names = F.create_map(*[F.lit(x) for pair in STATES.items() for x in pair])
    return steps.withColumn("places", places).select(
        "order_id", names[last["action"]].alias("state"), last["event_ts"].alias("since"),
        F.size("taken").cast("bigint").alias("accepted"), (F.size("actions") - F.size("taken")).cast("bigint").alias("rejected"),
        F.filter("actions", lambda a, i: ~F.array_contains("places", (i + 1).cast("bigint"))).alias("rejected_actions"))
