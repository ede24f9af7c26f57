"""Test SimHash fingerprints, near-duplicate pairs and connected components against brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    create_numbered_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillwright.llm import queries, simhash
from tillwright.llm.bit_slices import find_hamming_pairs


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    components = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in components else [root_id]
        while stack:
            fingerprint = fingerprints[stack.pop()]
            neighbors = [
                doc_id
                for doc_id in fingerprints.keys() - components.keys()
                if (fingerprints[doc_id] ^ fingerprint).bit_count() <= radius
            ]
            components |= dict.fromkeys(neighbors, root_id)
            stack += neighbors
    return components


def generate_chained_fingerprints(count: int, seed: int) -> list[int]:
    """Generate fingerprints by flipping a few bits of an earlier one. About a third derive directly from the first."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        fingerprints.append(
            rng.choice([fingerprints[0], fingerprints[-1], rng.choice(fingerprints)])
            ^ flip_mask
        )
    return fingerprints


def to_signed_int64(fingerprints: list[int]) -> np.ndarray:
    return np.array(fingerprints, np.uint64).view(np.int64)


def test_query_matches_brute_force(spark, medium_data):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_parquet_rows(
            medium_data, "documents", "doc_id", "text"
        )
    }
    components = reference_components(fingerprints, 3)
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, medium_data), expected)
    assert len(set(components.values())) < len(fingerprints)


def test_fingerprints_of_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "É é\x0b\x1c\xa0 x y",
        "a b c d",
        "a a a a a b",
        generate_text(1, 140_000),
    ]
    groups_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(create_numbered_documents(spark, texts))
    )
    expected = zip(
        to_signed_int64([reference_fingerprint(text) for text in texts]).tolist(),
        [0, 0, 0, *range(3, len(texts))],
    )
    assert_same_rows(groups_df.select("fingerprint", "component_id"), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_comparison_finds_all_bucket_pairs_within_radius(radius):
    fingerprints = generate_chained_fingerprints(400, radius)
    bucket_ends = np.repeat([1, 64, 65, 130, 400], [1, 63, 1, 65, 270])
    actual_pairs = [
        pair
        for left, right in find_hamming_pairs(
            to_signed_int64(fingerprints), bucket_ends, radius
        )
        for pair in zip(left, right)
    ]
    candidate_pairs = (
        (left, right)
        for left in range(400)
        for right in range(left + 1, bucket_ends[left])
    )
    assert sorted(actual_pairs) == [
        (a, b)
        for a, b in candidate_pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize(("radius", "bucket_size"), [(3, 40), (2, 4096)])
def test_splitting_oversized_buckets_preserves_components(spark, radius, bucket_size):
    fingerprints = generate_chained_fingerprints(500, 11)
    random.Random(1).shuffle(fingerprints)
    fingerprints_df = spark.createDataFrame(
        enumerate(to_signed_int64(fingerprints).tolist()),
        "doc_id long, fingerprint long",
    )
    components_df = simhash.find_components(fingerprints_df, radius, bucket_size).join(
        fingerprints_df, "fingerprint"
    )
    assert_same_rows(
        components_df.select("doc_id", "component_id"),
        reference_components(dict(enumerate(fingerprints)), radius).items(),
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 3000) for seed in range(4))
    expected_rows = [
        (2, f"{text_a} more"),
        (4, text_b),
        (4, text_c),
        (6, None),
        (None, text_d),
    ]
    duplicate_rows = [
        (3, text_a),
        (9, text_a.upper()),
        (None, text_a),
        (4, text_b),
        (7, ""),
        (None, text_d),
    ]
    docs = with_conflicting_columns(documents(spark, expected_rows + duplicate_rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected_rows)


def test_empty_input(spark):
    assert (
        simhash.drop_near_duplicates(create_numbered_documents(spark, [])).count() == 0
    )
