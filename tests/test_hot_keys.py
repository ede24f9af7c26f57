"""Tests that ordered scans, joins and connected components stay exact when groups span many partitions."""

import random
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests import plain
from tests.compare import assert_same_rows, get_query_plan, run_sql
from tillwright.operators import ordered
from tillwright.operators.components import connected_components
from tillwright.operators.joins import lookup_join
from tillwright.queries import business, duplicates, times
from tillwright.queries.restated import load_sql_queries

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where half the rows share a hot key, a sixth have a null key and the rest have rare keys."""
    return spark.range(0, 6000, 1, 8).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN concat('k', id % 700) END AS key",
        "xxhash64(id) AS place",
        "id % 11 - 5 AS value",
        "CASE WHEN id % 997 < 2 THEN id END AS rare",
    )


def test_running_sum_matches_builtin_window(skewed):
    key_window = Window.partitionBy("key")
    expected = skewed.select(
        "*",
        F.sum("value").over(key_window.orderBy("place")),
        F.sum("value").over(key_window),
    )
    assert_same_rows(
        ordered.with_running_sum(
            skewed, ["key"], ["place"], F.col("value"), "sum", "total"
        ),
        expected,
    )


def test_previous_value_is_forward_filled_across_all_null_partitions(skewed):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "*", F.last("rare", ignorenulls=True).over(preceding_window)
    )
    assert_same_rows(
        ordered.with_previous(skewed, ["key"], ["place"], F.col("rare"), "previous"),
        expected,
    )


def test_hot_key_is_split_across_partitions(skewed):
    hot_key_df = ordered.with_position(skewed, ["key"], ["place"], "position").filter(
        "key = 'hot'"
    )
    partition_counts = hot_key_df.groupBy(F.spark_partition_id()).count().collect()
    assert (
        len(partition_counts) >= 4
        and max(row["count"] for row in partition_counts) < 1600
    )


@pytest.mark.parametrize("size", [3, 1200])
def test_top_n_per_group_below_and_above_limit_threshold(skewed, size):
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("place")))
    )
    top_n_df = ordered.top_n_per_group(skewed, ["key"], [F.desc("place")], size, "n")
    assert_same_rows(top_n_df, expected.filter(F.col("n") <= size))


def test_lookup_join_uses_skew_join_against_own_aggregate(skewed, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    rows = joined_df.collect()
    assert "skew=true" in get_query_plan(joined_df)
    assert_same_rows(
        rows, skewed.withColumn("count", F.count("*").over(Window.partitionBy("key")))
    )


def reference_component_roots(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours, roots = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack.extend(neighbours[node])
    return roots


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_same_rows(
        components_df,
        [
            (node, root)
            for node, root in reference_component_roots(edges).items()
            if node != root
        ],
    )


def test_duplicate_clusters(spark, data_dir):
    rows = [row for row in plain.log(data_dir) if row.usable]
    seq_by_match_key = {}
    roots = reference_component_roots(
        (row.seq, seq_by_match_key.setdefault(match_key, row.seq))
        for row in rows
        for match_key in (row.event_id, (row.user_id, row.kind, row.value, row.instant))
    )
    cluster_sizes = Counter(roots.values())
    distinct_id_counts = Counter(
        root for root, _ in {(roots[row.seq], row.event_id) for row in rows}
    )
    expected = [
        (
            row.seq,
            row.event_id,
            root := roots[row.seq],
            cluster_sizes[root],
            distinct_id_counts[root],
        )
        for row in rows
    ]
    assert_same_rows(
        duplicates.duplicate_clusters(spark, data_dir),
        [row for row in expected if row[3] > 1],
    )


@pytest.mark.parametrize(
    "query",
    [
        duplicates.duplicate_rows,
        duplicates.dropped_duplicates,
        duplicates.double_charges,
        times.bucket_by_time,
        times.arrival_lateness,
        times.feed_gaps,
        business.user_running_balance,
        business.refund_matching,
        business.view_purchase_funnel,
    ],
)
def test_queries_match_reference_sql_when_groups_span_partitions(
    spark, odd_data, query
):
    assert_same_rows(
        query(spark, odd_data), run_sql(load_sql_queries()[query.__name__], odd_data)[1]
    )
