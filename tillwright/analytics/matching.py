"""Event matching and duplicate detection, without all-pairs comparisons within a group."""

from datetime import timedelta
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.calendar import (
    MINUTE,
    WEEK,
    to_micros,
    micros_between,
    seconds_between,
)
from tillwright.operators.components import connected_components
from tillwright.operators.joins import lookup_join
from tillwright.operators.ordered import with_previous
from tillwright.operators.values import has_kind
from tillwright.storage import checkpoint


def find_double_charges(events: DataFrame, max_gap: timedelta = MINUTE) -> DataFrame:
    """Find likely double charges: purchases at most `max_gap` after another with the same user and amount."""
    purchases = events.filter(has_kind("purchase")).selectExpr(
        "event_id", "user_id", "amount_value AS amount", "instant", "seq"
    )
    previous_time = F.col("previous.instant")
    event_time = F.col("instant")
    return (
        with_previous(
            purchases,
            ["user_id", "amount"],
            ["instant", "seq"],
            F.struct("event_id", "instant"),
            "previous",
        )
        .filter(micros_between(previous_time, event_time) <= to_micros(max_gap))
        .select(
            "event_id",
            "user_id",
            "amount",
            F.col("previous.event_id").alias("previous_event_id"),
            seconds_between(previous_time, event_time).alias("gap_seconds"),
        )
    )


def match_refunds(events: DataFrame, max_gap: timedelta = WEEK) -> DataFrame:
    """Match each refund to the latest purchase at or before it with the same user and absolute amount.

    The purchase columns are null if there is no match within `max_gap`. Purchases and refunds are sorted into one
    sequence, in which `purchase` sorts before `refund` when timestamps tie.
    """
    payments = events.filter(~has_kind("view")).select(
        "event_id",
        "user_id",
        F.abs("amount_value").alias("size"),
        "instant",
        "kind",
        "seq",
    )
    purchase = F.when(has_kind("purchase"), F.struct("event_id", "instant"))
    purchase_time = F.col("purchase.instant")
    refund_time = F.col("instant")
    is_within_gap = micros_between(purchase_time, refund_time) <= to_micros(max_gap)
    return (
        with_previous(
            payments,
            ["user_id", "size"],
            ["instant", "kind", "seq"],
            purchase,
            "purchase",
        )
        .filter(has_kind("refund"))
        .select(
            F.col("event_id").alias("refund_id"),
            "user_id",
            (-F.col("size")).alias("amount"),
            F.when(is_within_gap, F.col("purchase.event_id")).alias("purchase_id"),
            F.when(is_within_gap, seconds_between(purchase_time, refund_time)).alias(
                "wait_seconds"
            ),
        )
    )


def _find_linked_rows(df: DataFrame) -> DataFrame:
    """Return rows that share an id or content, with each group's minimum `seq` as `id_no` and `content_no`."""
    # In a valid row the sign of the amount determines the kind, so `kind` is not needed as a key.
    match_keys = {
        "id_no": ["event_id"],
        "content_no": ["user_id", "amount_value", "instant"],
    }
    linked_rows = df = checkpoint(df.select("seq", *chain(*match_keys.values())))
    for name, keys in match_keys.items():
        groups = df.groupBy(*keys).agg(
            F.min("seq").alias(name), F.count("*").alias("size")
        )
        linked_rows = lookup_join(
            linked_rows, groups.filter("size > 1").drop("size"), keys
        )
    group_ids = (F.coalesce(name, "seq").alias(name) for name in match_keys)
    return checkpoint(
        linked_rows.dropna("all", subset=list(match_keys)).select(
            "seq", "event_id", *group_ids
        )
    )


def find_duplicate_clusters(df: DataFrame) -> DataFrame:
    """Cluster valid rows, before deduplication, that represent the same event.

    Rows are linked if they share an id, or the same user, kind, amount and timestamp. Clusters are the connected
    components of these links, and unlinked rows are not returned. The graph's nodes are only the ids that share
    their content with another id, which is a small fraction of a feed.
    """
    linked_rows = _find_linked_rows(df)
    min_ids = linked_rows.groupBy("content_no").agg(F.min("id_no").alias("lowest"))
    roots = connected_components(
        lookup_join(linked_rows, min_ids, ["content_no"], "inner").select(
            "id_no", "lowest"
        )
    )
    members = lookup_join(
        linked_rows, roots.withColumnRenamed("node", "id_no"), ["id_no"]
    ).withColumn("cluster_seq", F.coalesce("root", "id_no"))
    clusters = members.groupBy("cluster_seq").agg(
        F.count("*").alias("cluster_rows"),
        F.count_if(F.col("seq") == F.col("id_no")).alias("cluster_ids"),
    )
    return lookup_join(
        members.select("seq", "event_id", "cluster_seq"),
        clusters,
        ["cluster_seq"],
        "inner",
    )
