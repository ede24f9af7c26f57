"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

import re

from tests.compare import get_query_plan, collect_rows
from tests.llm.corpus import (
    added,
    documents,
    create_numbered_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillwright.llm import queries
from tillwright.llm.decontamination import drop_contaminated, find_leaks, with_leaks

QUESTION_TEMPLATE = "{0} walks {2} {4} to the old mill and {1} walks {3} {4} more than that. How far did {0} and {1} walk today?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Ines", "Tomas", 12, 7, "miles")


def benchmark(spark, *texts):
    return create_numbered_documents(spark, texts).withColumnRenamed(
        "doc_id", "item_id"
    )


def verdicts(spark, texts, *items):
    leaks_per_doc = added(
        with_leaks(
            with_conflicting_columns(create_numbered_documents(spark, texts)),
            benchmark(spark, *items),
        ),
        "leaks",
    )
    return [
        [(leak["item_id"], leak["reparameterised"]) for leak in leaks]
        for leaks in leaks_per_doc
    ]


def test_query_matches_brute_force_ngram_overlap(spark, medium_data):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_parquet_rows(medium_data, "benchmark", "text")
        )
    )
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in read_parquet_rows(
            medium_data, "documents", "doc_id", "text"
        )
    }
    assert (
        dict(
            collect_rows(
                queries.benchmark_leaks(spark, medium_data).select(
                    "doc_id", "contaminated"
                )
            )
        )
        == expected
    )
    assert 10 < sum(expected.values()) < 100


def test_reparameterised_items_match_only_with_consistent_substitutions(spark):
    inconsistent_text = "Ana walks 3 km to the old mill and Bo walks 4 km more than that. How far did Cy and Di walk today?"
    cases = {
        f"Some Words First {BENCHMARK_ITEM} and after": [(0, False)],
        BENCHMARK_ITEM.upper().replace(" ", "!!\n"): [(0, False)],
        BENCHMARK_ITEM.lower(): [(0, False)],
        QUESTION_TEMPLATE.format("Mary Ann", "Åsa", "1,250.5", "nine", "km"): [
            (0, True)
        ],
        QUESTION_TEMPLATE.format("Tomas", "Ines", 5, 5, "yards"): [(0, True)],
        inconsistent_text: [],
        QUESTION_TEMPLATE.format("Bo", "Bo", 3, 4, "km"): [],
        QUESTION_TEMPLATE.format("Ana", "Bo", 3, 4, "km").replace(
            "4 km", "4 hours"
        ): [],
        "Ines walks 12 miles to the old mill and rests.": [],
        generate_text(1, 200): [],
    }
    assert verdicts(spark, cases, BENCHMARK_ITEM) == list(cases.values())


def test_matches_partial_short_and_numeric_items(spark):
    long_item_words = generate_text(2, 80).split()
    items = [
        " ".join(long_item_words),
        "what colour is the moon",
        "3 5 8 13 21 34 55 89 144",
        "yes",
        "",
        None,
    ]
    cases = {
        " ".join(long_item_words[20:33]): [(0, False)],
        " ".join(long_item_words[20:32]): [],
        " ".join([*long_item_words[:9], "changed", *long_item_words[10:19]]): [
            (0, False)
        ],
        f"{generate_text(3, 150_000)} What colour is the moon": [(1, False)],
        "so 3, 5, 8, 13, 21, 34, 55, 89, 144": [(2, False)],
        "1 2 3 4 5 6 7 8 9 10": [],
        "yes": [],
        "": [],
        None: [],
    }
    assert verdicts(spark, cases, *items) == list(cases.values())


def test_drop_contaminated_handles_null_and_duplicate_ids(spark, as_if_large):
    clean_rows = [(1, "clean"), (2, None), (3, "twice"), (3, "twice"), (None, "clean")]
    docs = documents(
        spark,
        [
            *clean_rows,
            (1, BENCHMARK_ITEM),
            (4, BENCHMARK_ITEM),
            (4, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
        ],
    )
    benchmark_df = documents(
        spark, [(None, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)]
    ).toDF("item_id", "text")
    assert (
        sorted(collect_rows(drop_contaminated(docs, benchmark_df)), key=str)
        == clean_rows
    )


def test_empty_input(spark):
    assert verdicts(spark, [BENCHMARK_ITEM]) == [[]]
    assert verdicts(spark, [], BENCHMARK_ITEM) == []


def test_plan_tokenizes_once_without_python_udfs_or_cross_joins(spark):
    plan = get_query_plan(
        find_leaks(
            create_numbered_documents(spark, [BENCHMARK_ITEM]),
            benchmark(spark, BENCHMARK_ITEM),
        )
    )
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Python|Arrow|Cartesian|NestedLoop", plan
    )
