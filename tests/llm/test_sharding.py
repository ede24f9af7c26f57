"""Test that shards are balanced and that rebalancing makes minimal changes to the stored shard map."""

import zlib
from collections import Counter, defaultdict

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    create_numbered_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillwright.llm import queries
from tillwright.llm.sharding import (
    load_shard_map,
    plan_shards,
    build_shard_manifest,
    with_shard,
    with_weights,
    write_shards,
)


def get_shard_sizes(weighted_df, shard_map) -> list[int]:
    return [
        size
        for _, size in sorted(
            collect_rows(
                with_shard(weighted_df, shard_map).groupBy("shard").sum("size")
            )
        )
    ]


def is_balanced(sizes: list[int], tolerance: float) -> bool:
    mean = sum(sizes) / len(sizes)
    return all(abs(size - mean) <= tolerance * mean for size in sizes)


def test_query_assigns_every_document_to_a_shard(spark, medium_data):
    encoded_texts = {
        doc_id: text.encode()
        for doc_id, text in read_parquet_rows(
            medium_data, "documents", "doc_id", "text"
        )
    }
    rows = queries.shard_assignments(spark, medium_data).collect()
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded_texts.items()
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    shard_sizes = Counter()
    positions_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        positions_by_shard[row.shard].append(row.slot)
    assert sorted(shard_sizes) == list(range(16)) and is_balanced(
        list(shard_sizes.values()), 0.01
    )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert len({(encoded_texts[row.doc_id], row.shard) for row in rows}) == len(
        set(encoded_texts.values())
    )


def test_rebalances_when_shard_count_or_data_changes(spark, tmp_path):
    map_path = str(tmp_path / "map")
    texts = [generate_text(seed, 5 + seed % 40) for seed in range(4000)]
    weighted_df = with_weights(create_numbered_documents(spark, texts))
    initial_map = plan_shards(weighted_df, map_path, shards=8, slots=1024)
    assert (
        plan_shards(weighted_df, map_path, shards=8) == initial_map
        and initial_map.version == 1
    )

    scaled_up_map = plan_shards(weighted_df, map_path, shards=9)
    slot_sizes = dict(
        collect_rows(
            with_shard(weighted_df, initial_map).groupBy("virtual_slot").sum("size")
        )
    )
    moved_slots = [
        slot for slot in scaled_up_map.moved_slots(initial_map) if slot in slot_sizes
    ]
    assert scaled_up_map.version == 2 and is_balanced(
        get_shard_sizes(weighted_df, scaled_up_map), 0.01
    )
    assert {scaled_up_map.owners[slot] for slot in moved_slots} == {8}

    extended_df = with_weights(
        create_numbered_documents(
            spark, texts + [generate_text(-seed, 3000) for seed in range(1, 6)]
        )
    )
    rebalanced_map = plan_shards(extended_df, map_path, shards=9)
    assert not is_balanced(
        get_shard_sizes(extended_df, scaled_up_map), 0.01
    ) and is_balanced(get_shard_sizes(extended_df, rebalanced_map), 0.01)
    assert len(rebalanced_map.moved_slots(scaled_up_map)) < 100

    scaled_down_map = plan_shards(extended_df, map_path, shards=4)
    assert set(scaled_down_map.owners) == {0, 1, 2, 3} and is_balanced(
        get_shard_sizes(extended_df, scaled_down_map), 0.01
    )
    (tmp_path / "map" / "version=5").mkdir()
    assert (load_shard_map(spark, map_path, 1), load_shard_map(spark, map_path)) == (
        initial_map,
        scaled_down_map,
    )


def test_hot_key_is_spread_across_shards(spark, tmp_path, as_if_large):
    weighted_df = with_weights(
        create_numbered_documents(
            spark,
            [generate_text(0 if seed % 3 == 0 else seed, 20) for seed in range(3000)],
        )
    )
    shard_map = plan_shards(weighted_df, str(tmp_path / "map"), shards=16)
    assert len(shard_map.spread_texts) == 1 and is_balanced(
        get_shard_sizes(weighted_df, shard_map), 0.01
    )


def test_edge_case_rows_appear_in_manifest_and_shards(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (None, "nameless"),
        (4, "x" * 2_000_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    shard_map = plan_shards(with_weights(docs), str(tmp_path / "map"), shards=2)
    manifest_df = build_shard_manifest(with_shard(with_weights(docs), shard_map))
    assert_same_rows(
        manifest_df.select("doc_id", "size"),
        [(1, 1), (2, 1), (3, 3), (3, 3), (None, 9), (4, 2_000_001)],
    )
    assert_same_rows(
        manifest_df.select("shard", "position"),
        [(0, 0), *((1, position) for position in range(5))],
    )
    write_shards(docs, shard_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.select("doc_id", "text"), rows)
    assert_same_rows(
        written_df.select("doc_id", "shard"), manifest_df.select("doc_id", "shard")
    )


def test_empty_input(spark, tmp_path):
    weighted_df = with_weights(create_numbered_documents(spark, []))
    shard_map = plan_shards(weighted_df, str(tmp_path / "map"), shards=2, slots=4)
    assert (
        shard_map.owners == [0, 1, 0, 1]
        and build_shard_manifest(with_shard(weighted_df, shard_map)).count() == 0
    )
