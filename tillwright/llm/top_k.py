"""Exact top-k search by inner product, over a forest of M-trees.

Vectors are hash-partitioned into shards of bounded size, with one tree per shard, and queries into blocks of
bounded size. Each task searches one tree for one query block, and Spark merges the per-tree top-k results.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillwright.llm.frames import checkpoint_and_release_shuffle
from tillwright.llm.mtree import MTree, to_matrix, bulk_load
from tillwright.operators.ordered import top_n_per_group

_QUERIES_PER_TRAVERSAL = 256

# Below these squared norms, no inner product or distance overflows its type.
_MAX_SQUARED_NORM = {"bigint": 9.2e18, "double": 1e300}


def _get_element_type(df: DataFrame) -> str:
    return (
        "bigint"
        if isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )


def _filter_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    element_type = _get_element_type(df)
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    valid_df = df.filter(
        F.col(id_col).isNotNull() & (squared_norm < _MAX_SQUARED_NORM[element_type])
    )
    return valid_df.select(
        F.col(id_col).cast("long"), F.col("vector").cast(f"array<{element_type}>")
    )


def build_index(
    vectors: DataFrame, shard_size: int = 16_384, page_size: int = 64
) -> DataFrame:
    """Index rows of `vec_id` and `vector`. The result is a plain table (see `mtree`) that can be stored and reused.

    Rows are dropped if the id, the vector or a component is null, if a component is not finite, or if the norm is so
    large that a score could overflow. Vectors with fewer dimensions are treated as zero-padded. Rows are deduplicated.
    """
    if page_size < 2:
        raise ValueError("page_size must be at least 2.")
    valid_df = checkpoint_and_release_shuffle(
        _filter_valid_vectors(vectors, "vec_id").distinct()
    )
    num_shards = max(ceil(valid_df.count() / shard_size), 1)
    valid_df = valid_df.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id", "vector"), num_shards)
    )
    schema = f"{valid_df.schema.toDDL()}, lift double, page long, child long, radius double, parent_distance double"
    return checkpoint_and_release_shuffle(
        valid_df.groupBy("shard").applyInArrow(
            lambda shard: bulk_load(shard, page_size), schema
        )
    )


def _search_tree(
    entries: pa.Table, query_block: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    if not len(entries) or not len(query_block):
        score_type = entries["vector"].type.value_type
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
        ).empty_table()
    tree = MTree(entries)
    query_ids = query_block["query_id"].to_numpy()
    queries = to_matrix(query_block["vector"], tree.vectors.shape[1])
    results = []
    for batch_indices in np.array_split(
        np.argsort(tree.neighbourhoods(queries)),
        ceil(len(query_ids) / _QUERIES_PER_TRAVERSAL),
    ):
        query_indices, vec_ids, scores = tree.search(
            queries[batch_indices], query_ids[batch_indices] if skip_own else None, k
        )
        results.append(
            pa.table(
                {
                    "query_id": query_ids[batch_indices][query_indices],
                    "vec_id": vec_ids,
                    "score": scores,
                }
            )
        )
    return pa.concat_tables(results)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = False,
    block_size: int = 4096,
) -> DataFrame:
    """For rows of `query_id` and `vector`, return the 1-based `rank`, `vec_id` and `score` of the top `k` vectors.

    The score is the inner product, a long for integer vectors. Ties are broken by the smaller `vec_id`, and an index
    with fewer than `k` vectors returns all of them. With `skip_own`, vectors with the query's own id are excluded.
    Invalid queries (see `build_index`) return no rows, and a duplicated `query_id` uses its minimum vector.
    """
    element_type = _get_element_type(index)
    if k < 1 or _get_element_type(queries) != element_type:
        raise ValueError(
            "k must be positive, and the queries must be integers if and only if the index is."
        )
    queries = checkpoint_and_release_shuffle(
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
    )
    num_blocks = max(ceil(queries.count() / block_size), 1)
    max_shard = index.agg(F.max("shard")).first()[0] or 0
    replicated_index = index.withColumn(
        "block", F.explode(F.expr(f"sequence(0L, {num_blocks - 1})"))
    )
    replicated_queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), num_blocks)
    )
    replicated_queries = replicated_queries.withColumn(
        "shard", F.explode(F.expr(f"sequence(0L, {max_shard})"))
    )
    cogrouped = replicated_index.groupBy("shard", "block").cogroup(
        replicated_queries.groupBy("shard", "block")
    )
    candidates = cogrouped.applyInArrow(
        lambda entries, query_block: _search_tree(entries, query_block, k, skip_own),
        f"query_id long, vec_id long, score {element_type}",
    )
    top_k_df = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")
