"""Test exact substring deduplication against a brute-force count of every sliding window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    added,
    documents,
    create_numbered_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillwright.llm import queries
from tillwright.llm.difference_cover import build_suffix_array
from tillwright.llm.repeats import with_repeats_removed


def brute_force_repeats(texts: list[str | None], window: int) -> list[dict]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[offset : offset + window]
        for data in encoded_texts
        for offset in range(len(data) - window + 1)
    )
    results = []
    for data in encoded_texts:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if window_counts[data[offset : offset + window]] > 1:
                duplicate_mask[offset : offset + window] = b"x" * window
        removed_spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            {
                "removed": removed_spans,
                "kept": bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            }
        )
    return results


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 3]), max_size=70)
    | st.lists(st.sampled_from([1, 5, 2**22]), max_size=30)
)
def test_suffix_array_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda offset: symbols[offset:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_query_matches_brute_force(spark, small_data):
    doc_ids, texts = zip(*read_parquet_rows(small_data, "documents", "doc_id", "text"))
    expected = []
    for doc_id, text, reference in zip(doc_ids, texts, brute_force_repeats(texts, 200)):
        num_bytes = len(text.encode())
        kept_bytes = reference["kept"]
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(kept_bytes),
                len(reference["removed"]),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, small_data), expected)


def test_boundaries_overlaps_and_long_texts(spark):
    full_window = generate_text(1, 99)[:200]
    partial_window = generate_text(2, 99)[:199]
    split_text = generate_text(3, 80)
    texts = [
        f"<{full_window}>",
        f"[{full_window}]",
        f"<{partial_window}>",
        f"[{partial_window}]",
        None,
        "",
        "same",
        "same",
        # A single window, two overlapping windows, and periodic texts with short and long periods.
        "a" * 200,
        "b" * 201,
        "cd" * 5000,
        generate_text(4, 300) * 3,
        # A match must not cross a document boundary, but it can end inside a multi-byte character.
        split_text[:150],
        split_text[150:300],
        split_text,
        f"{generate_text(5, 50)}é",
        f"{generate_text(5, 50)}è",
        f"{generate_text(6, 60)}{generate_text(7, 30_000)}{generate_text(6, 60)}",
        "\0" * 200 + "1",
        "\0" * 199 + "2",
    ]
    actual = added(
        with_repeats_removed(
            with_conflicting_columns(create_numbered_documents(spark, texts))
        ),
        "deduplicated",
    )
    assert actual == brute_force_repeats(texts, 200)
    assert [row["kept"] for row in actual[:2]] == [b"<>", b"[]"] and not actual[2][
        "removed"
    ]


@pytest.mark.parametrize(("window", "crowd"), [(1, 256), (12, 2), (60, 3)])
def test_finds_all_repeats_with_high_frequency_anchors(spark, window, crowd):
    rng = random.Random(window)
    passage = generate_text(8, 25)
    excerpts = [passage[rng.randint(0, 9) : -rng.randint(1, 9)] for _ in range(40)]
    texts = [
        generate_text(seed, 6) + excerpt + generate_text(seed + 40, 5)
        for seed, excerpt in enumerate(excerpts)
    ]
    texts += [generate_text(9, 40)] * 30 + [
        "".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(60)
    ]
    actual = added(
        with_repeats_removed(create_numbered_documents(spark, texts), window, crowd),
        "deduplicated",
    )
    assert actual == brute_force_repeats(texts, window)


def test_null_and_duplicate_ids(spark):
    rows = [
        (1, generate_text(1, 60)),
        (1, generate_text(1, 60)),
        (2, generate_text(2, 60)),
        (2, generate_text(3, 60)),
        (None, generate_text(3, 70)),
    ]
    result_df = with_repeats_removed(documents(spark, rows)).selectExpr(
        "doc_id", "deduplicated.kept"
    )
    expected = brute_force_repeats([text for _, text in rows], 200)
    assert_same_rows(
        result_df,
        [(doc_id, reference["kept"]) for (doc_id, _), reference in zip(rows, expected)],
    )


def test_empty_input(spark):
    assert (
        added(
            with_repeats_removed(create_numbered_documents(spark, [])), "deduplicated"
        )
        == []
    )
