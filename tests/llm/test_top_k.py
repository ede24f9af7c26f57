"""Tests that M-tree top-k search returns the same results as a brute-force search."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import run_sql, with_conflicting_columns
from tillwright.llm import queries, top_k
from tillwright.llm.mtree import MTree, bulk_load


def brute_force_top_k(
    vectors: list[tuple], query_vectors: list[tuple], k: int, skip_own: bool = True
) -> list[tuple]:
    rows = []
    for query_id, query in query_vectors:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if not (skip_own and vec_id == query_id)
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def generate_clustered_vectors(
    count: int, dim: int, num_clusters: int = 30
) -> np.ndarray:
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(num_clusters, dim))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(num_clusters, size=count)]
        + rng.normal(0, 30, (count, dim))
    ).astype(int)


def build_tree(vectors: np.ndarray, page_size: int) -> pa.Table:
    return bulk_load(
        pa.table({"vec_id": range(len(vectors)), "vector": vectors.tolist()}), page_size
    )


def test_query_matches_reference_sql(spark, small_data):
    result = queries.nearest_embeddings(spark, small_data)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        result,
        run_sql(
            queries.load_reference_sql("nearest_embeddings"), small_data, "embeddings"
        ),
    )


def test_pages_are_bounded_and_radii_cover_their_subtrees():
    entries = build_tree(generate_clustered_vectors(700, 5), page_size=8).to_pylist()
    pages = {}
    for entry in entries:
        pages.setdefault(entry["page"], []).append(
            entry | {"point": np.array([*entry["vector"], entry["lift"]])}
        )

    def check_and_collect_leaves(node: dict) -> list[dict]:
        if node["child"] < 0:
            return [node]
        for entry in pages[node["child"]]:
            assert entry["parent_distance"] == pytest.approx(
                np.linalg.norm(entry["point"] - node["point"])
            )
        leaves = [
            leaf
            for entry in pages[node["child"]]
            for leaf in check_and_collect_leaves(entry)
        ]
        assert node["radius"] == pytest.approx(
            max(np.linalg.norm(leaf["point"] - node["point"]) for leaf in leaves)
        )
        return leaves

    assert sorted(
        leaf["vec_id"] for entry in pages[0] for leaf in check_and_collect_leaves(entry)
    ) == list(range(700))
    assert max(map(len, pages.values())) <= 8


def test_pruning_skips_most_inner_products():
    vectors = generate_clustered_vectors(6000, 8)
    tree = MTree(build_tree(vectors, page_size=16))
    for query in vectors[:20]:
        _, neighbor_ids, _ = tree.search(query[None].astype(float), None, 5)
        assert (
            neighbor_ids.tolist()
            == np.argsort(-vectors @ query, kind="stable")[:5].tolist()
        )
    assert tree.computed < 0.1 * 20 * len(vectors)


@pytest.mark.parametrize("kind", ["long", "double"])
def test_search_across_shards_and_blocks_with_ties_and_skew(spark, as_if_large, kind):
    scale = 1 if kind == "long" else 0.25
    matrix = np.random.default_rng(1).integers(-3, 4, (300, 4)) * scale
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist()))
    df = with_conflicting_columns(
        spark.createDataFrame(vectors, f"vec_id long, vector array<{kind}>")
    )
    index = top_k.build_index(df, shard_size=70, page_size=4)
    query_df = df.filter("vec_id % 7 = 0").withColumnRenamed("vec_id", "query_id")
    assert_same_rows(
        top_k.search(index, query_df, 6, skip_own=True, block_size=15),
        brute_force_top_k(vectors, vectors[::7], 6),
    )


def test_search_handles_edge_case_vectors_and_empty_inputs(spark):
    large_value = 2_000_000_000
    valid_rows = [
        (1, [large_value, 1]),
        (2, [large_value, 2]),
        (3, [5]),
        (4, []),
        (5, [0, -1, 7]),
    ]
    invalid_rows = [(None, [1, 1]), (6, None), (7, [1, None]), (8, [2**62, 0])]
    df = spark.createDataFrame(
        [*valid_rows, valid_rows[0], *invalid_rows], "vec_id long, vector array<long>"
    )
    index = top_k.build_index(df, page_size=2)
    query_df = df.toDF("query_id", "vector")
    assert_same_rows(
        top_k.search(index, query_df, 9),
        brute_force_top_k(valid_rows, valid_rows, 9, skip_own=False),
    )
    assert top_k.search(index, query_df.limit(0), 3).count() == 0
    assert top_k.search(top_k.build_index(df.limit(0)), query_df, 3).count() == 0


def test_query_excludes_null_and_non_finite_vectors(spark, tmp_path):
    vectors = [
        [0.5, -0.01],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        None,
        [1.0, None],
        [0.26, 0.5],
    ]
    table = {
        "vec_id": [0, 20, 40, 60, 80, 3],
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(table), tmp_path / "embeddings.parquet")
    assert_same_rows(
        queries.nearest_embeddings(spark, str(tmp_path)), [(0, 1, 3, 32 * 16 - 1 * 32)]
    )
