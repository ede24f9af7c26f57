"""Test that rank-order n-gram profiles match a reference implementation and identify the language of unseen texts."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import get_query_plan
from tests.llm.corpus import (
    added,
    documents,
    create_numbered_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillwright.llm import queries
from tillwright.llm.language import (
    filter_by_language_score,
    train_language_profiles,
    with_language,
)

# Syllables for each synthetic language.
SYLLABLES = {
    "soft": "la le li lo mu na ña",
    "hard": "kra tok grr zek Ütz",
    "far": "да не то 𐐨",
}


def reference_profile(text: str, profile_size: int) -> list[str]:
    ngram_counts = Counter()
    for word in "".join(
        char if char.isalpha() else " " for char in text.lower()
    ).split():
        ngram_counts.update(
            f" {word} "[i : i + n] for n in (1, 2, 3) for i in range(len(word) + 3 - n)
        )
    del ngram_counts[" "]
    return sorted(ngram_counts, key=lambda ngram: (-ngram_counts[ngram], ngram))[
        :profile_size
    ]


@pytest.fixture(scope="module")
def profiles() -> dict[str, list[str]]:
    return {
        lang: reference_profile(generate_text(1, 2000, syllables), 60)
        for lang, syllables in SYLLABLES.items()
    }


def test_accuracy_on_held_out_documents(spark, medium_data):
    labels = dict(read_parquet_rows(medium_data, "documents", "doc_id", "lang"))
    result_df = queries.document_languages(spark, medium_data)
    assert get_query_plan(result_df).count("identify(") == 1
    rows = result_df.collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    docs.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 4 = 2, 'leak', lang)")
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        queries.document_languages(spark, str(tmp_path))
        .filter("lang_pred = 'leak'")
        .count()
        == 0
    )


def test_profiles_use_full_text_of_all_labelled_documents(spark):
    rows = [
        (lang, generate_text(seed, 50, syllables) + ", 42!")
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    rows += [
        rows[0],
        ("soft", "a " * 600_000 + "zzy " * 9),
        (None, "unlabelled"),
        ("soft", None),
        ("mute", "123"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )
    text_by_lang = {
        lang: " ".join(text or "" for label, text in rows if label == lang)
        for lang in SYLLABLES
    }
    assert train_language_profiles(docs, 90) == {
        lang: reference_profile(text, 90) for lang, text in text_by_lang.items()
    }


def test_scores_match_normalized_out_of_place_distance(spark, profiles):
    texts = [
        generate_text(
            seed, 1 + seed**3, " ".join(list(SYLLABLES.values())[seed % 3 :][:2])
        )
        for seed in range(12)
    ]
    expected = []
    for text in texts:
        doc_profile = reference_profile(text, 25)
        distance, lang = min(
            (
                sum(
                    (
                        abs(lang_profile.index(ngram) - rank)
                        if ngram in lang_profile
                        else 60
                    )
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, lang_profile in profiles.items()
        )
        expected.append(
            {
                "lang": lang,
                "score": pytest.approx(1 - distance / (60 * len(doc_profile))),
            }
        )
    docs = with_conflicting_columns(create_numbered_documents(spark, texts))
    assert added(with_language(docs, profiles, 25), "language") == expected


def test_edge_case_texts_ties_and_score_filtering(spark, profiles):
    long_text = generate_text(2, 400_000, SYLLABLES["hard"])
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 ½ 🙂"),
            (4, "日本語"),
            (5, long_text),
            (6, "lalo"),
            (6, "lalo"),
        ],
    )
    predictions = added(with_language(docs, profiles), "language")
    assert [row["lang"] for row in predictions] == [
        "und",
        "und",
        "und",
        "far",
        "hard",
        "soft",
        "soft",
    ]
    assert [row["score"] for row in predictions[:4]] == [0, 0, 0, 0]
    assert added(filter_by_language_score(docs, profiles), "doc_id") == [5, 6, 6]


def test_empty_input(spark, profiles):
    empty_df = create_numbered_documents(spark, [])
    assert train_language_profiles(empty_df.withColumn("lang", F.lit("en"))) == {}
    assert added(with_language(empty_df, profiles), "language") == []
    assert added(
        with_language(create_numbered_documents(spark, ["words"]), {}), "language"
    ) == [{"lang": "und", "score": 0}]
