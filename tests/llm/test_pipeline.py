"""Test the corpus pipeline stage by stage and end to end. All texts and credentials are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpus import (
    added,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tillwright.llm import frames, tokens
from tillwright.llm.secret_scan import redact_secrets

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
ITEM = generate_text(1, 30)
LONG = generate_text(2, 120_000)
ROWS = [
    (1, LONG),
    (2, f"{LONG} bade"),
    (3, generate_text(3, 80)),
    (3, generate_text(3, 80)),
    (4, None),
    (5, ""),
    (6, "1234 !!"),
    (7, f"{generate_text(4, 50)} {ITEM}"),
    (8, f"{generate_text(5, 50)} password=madeupforthetest"),
    (None, generate_text(6, 80)),
]
REDACTED_TEXT = f"{generate_text(5, 50)} [REDACTED]"


def write_documents_dir(data_dir, rows: list[tuple], lang: str | None = "xx") -> str:
    records = [
        dict(zip(SCHEMA.names, (doc_id, text, lang, None, len(text or ""))))
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_stages_handle_edge_case_rows_and_extra_columns(spark, tmp_path):
    data_dir = write_documents_dir(tmp_path, ROWS)
    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    expected_ids_per_stage = [
        [1, 2, 3, 3, 7, 8, None],
        [1, 3, 7, 8, None],
        [1, 3, 8, None],
        [1, 3, 8, None],
    ]
    for (stage_name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_per_stage
    ):
        result_df = stage(spark, docs, data_dir)
        assert result_df.dtypes == docs.dtypes
        result_df.write.parquet(f"{data_dir}/{stage_name}")
        docs = spark.read.parquet(f"{data_dir}/{stage_name}")
        assert added(docs, "doc_id") == expected_ids
    assert_same_rows(
        docs.filter("doc_id = 8").select("text", "n_chars"),
        [(REDACTED_TEXT, len(REDACTED_TEXT))],
    )
    assert (
        added(corpus_pipeline.tokenize(spark, docs, data_dir), "lossless") == [True] * 4
    )


def test_output_token_ids_decode_to_cleaned_texts(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_documents_dir(tmp_path, ROWS[2:], lang=None)
    )
    decoded_df = result_df.withColumn(
        "text", tokens.decode(tokens.load_model(spark), F.col("ids"))
    )
    assert added(decoded_df, "text") == [
        generate_text(3, 80),
        REDACTED_TEXT,
        generate_text(6, 80),
    ]


def test_stages_handle_null_values(spark, tmp_path):
    data_dir = write_documents_dir(tmp_path, [(None, None), (None, "")], lang=None)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert [
        len(stage(spark, docs, data_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ] == [0, 1, 2, 2, 2]


def test_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_documents_dir(tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "lossless"]
        and result_df.count() == 0
    )


def test_uses_sort_merge_join_when_findings_exceed_broadcast_limit(
    spark, as_if_large, monkeypatch
):
    docs = create_numbered_documents(spark, ["token=madeupforthetest", "clean"])
    for broadcast_limit, expected_join in [
        (1, "BroadcastHashJoin"),
        (0, "SortMergeJoin"),
    ]:
        monkeypatch.setattr(frames, "BROADCAST_FINDINGS", broadcast_limit)
        redacted_df = redact_secrets(docs)
        assert expected_join in get_query_plan(redacted_df) and added(
            redacted_df, "text"
        ) == ["[REDACTED]", "clean"]
