"""Test the ordinal quality model on held-out documents and edge cases."""

import random

import numpy as np
import pytest

from tests.compare import collect_rows
from tests.llm.corpus import (
    added,
    documents,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tillwright.llm import queries
from tillwright.llm.quality import train_grade_model, filter_by_grade, with_grade


def create_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def test_keep_rates_on_held_out_documents(spark, large_data):
    docs = queries.read_documents(spark, large_data)
    ratings_df = queries.ratings_from_labels(
        queries.read_table(spark, large_data, "labels")
    ).toDF("doc_id", "grade")
    model = train_grade_model(docs, ratings_df.filter("doc_id % 4 != 0"))
    held_out_df = docs.join(
        ratings_df.filter("doc_id % 4 = 0").toDF("doc_id", "rating"), "doc_id"
    )
    labels, tail_probs = np.array(
        collect_rows(
            with_grade(held_out_df, model, queries.CLEAN).select("rating", "grade.tail")
        )
    ).T
    keep_rates = {
        grade: (tail_probs[labels == grade] >= 0.5).mean()
        for grade in (queries.JUNK, queries.TOXIC, queries.CLEAN)
    }
    assert (
        keep_rates[queries.CLEAN] > 0.97
        and keep_rates[queries.JUNK] < 0.1
        and keep_rates[queries.TOXIC] < 0.2
    ), keep_rates


def test_query_grades_every_document(spark, small_data):
    rows = collect_rows(queries.quality_grades(spark, small_data))
    assert len(rows) == 200
    for _, expected_grade, tail_prob, keep in rows:
        assert 0 <= 2 * tail_prob <= expected_grade + 1e-9 <= 2 + 1e-6 and keep == (
            tail_prob >= 0.5
        )


def test_learns_five_grade_ordinal_scale(spark):
    rng = random.Random(2)
    grades = [rng.choice([1, 2, 3, 4, 5]) for _ in range(1200)]
    texts = [
        " ".join(rng.choices(["lucid", "muddled"], [grade**2, (6 - grade) ** 2], k=300))
        for grade in grades
    ]
    docs = with_conflicting_columns(create_numbered_documents(spark, texts))
    model = train_grade_model(
        docs, create_ratings_df(spark, list(enumerate(grades))[:900]), max_rows=800
    )
    assert (
        model.grades.tolist() == [1, 2, 3, 4, 5]
        and (np.diff(model.thresholds) > 0).all()
    )
    predictions = added(with_grade(docs, model, min_grade=4), "grade")[900:]
    assert (
        np.mean(
            [
                round(row["expected"]) == grade
                for row, grade in zip(predictions, grades[900:])
            ]
        )
        > 0.9
    )
    selected_indices = [
        doc_id - 900
        for doc_id in added(filter_by_grade(docs, model, 4), "doc_id")
        if doc_id >= 900
    ]
    assert selected_indices == [
        i for i, row in enumerate(predictions) if row["tail"] >= 0.5
    ]


def test_edge_case_documents_and_ratings(spark):
    rows = [
        (1, "good"),
        (1, "good"),
        (2, "BAD!!"),
        (3, None),
        (4, ""),
        (5, generate_text(1, 300_000)),
        (None, "good"),
    ]
    docs = documents(spark, rows)
    model = train_grade_model(
        docs,
        create_ratings_df(
            spark,
            [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (None, 1), (99, 7)],
        ),
    )
    good, duplicate, bad, null_text, empty_text, long_text, null_id = added(
        with_grade(docs, model, 1), "grade"
    )
    assert model.grades.tolist() == [0, 1]
    assert (
        good == duplicate == null_id
        and null_text == empty_text
        and bad["tail"] < null_text["tail"] < good["tail"]
    )
    assert long_text["expected"] == pytest.approx(long_text["tail"])


def test_insufficient_training_data(spark):
    docs = create_numbered_documents(spark, ["text"])
    single_grade_model, empty_model = (
        train_grade_model(docs, create_ratings_df(spark, rows))
        for rows in ([(0, 3)], [])
    )
    assert added(with_grade(docs, single_grade_model, 3), "grade") == [
        {"expected": 3, "tail": 1}
    ]
    assert added(with_grade(docs, single_grade_model, 4), "grade") == [
        {"expected": 3, "tail": 0}
    ]
    assert added(with_grade(docs, empty_model, 1), "grade") == [
        {"expected": None, "tail": None}
    ]
    assert added(with_grade(docs.limit(0), single_grade_model, 1), "grade") == []
    assert (
        len(
            train_grade_model(
                create_numbered_documents(spark, []), create_ratings_df(spark, [(0, 3)])
            ).grades
        )
        == 0
    )
