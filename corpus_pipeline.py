"""Preprocess raw documents into token ids for training.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last preserve the
`documents` schema. Each output is written to shared storage and read back, so it survives executor loss.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.decontamination import drop_contaminated
from tillwright.llm.frames import unique_column_name
from tillwright.llm.language import filter_by_language_score, train_language_profiles
from tillwright.llm.queries import read_documents, read_table, build_token_table
from tillwright.llm.secret_scan import redact_secrets
from tillwright.llm.simhash import drop_near_duplicates
from tillwright.session import configure, start_session
from tillwright.storage import new_scratch_dir

# Prose in a known alphabetic language scores about 0.9, a short snippet about 0.7, and an unknown script 0.
MIN_LANGUAGE_SCORE = 0.4


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language profile trained on the `lang` labels.

    Documents are filtered by score, not by their own label. If none is labelled, keep every text containing a letter.
    """
    configure(spark)
    profiles = train_language_profiles(docs)
    if not profiles:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return filter_by_language_score(docs, profiles, MIN_LANGUAGE_SCORE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate group. Identical rows count as duplicates, as do texts without words."""
    configure(spark)
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` for affected rows. Other rows, including null texts, are unchanged."""
    configure(spark)
    original_text_col = unique_column_name(docs, "before")
    redacted_df = redact_secrets(docs.withColumn(original_text_col, F.col("text")))
    n_chars = F.when(
        F.col("text") != F.col(original_text_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text and check that it round-trips. Null text yields null ids; empty text yields an empty array."""
    configure(spark)
    return build_token_table(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the token ids of the remaining documents."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = new_scratch_dir(spark, "corpus")
    for stage_name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{stage_name}")
        docs = spark.read.schema(result_df.schema).parquet(
            f"{scratch_dir}/{stage_name}"
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean the documents of a data folder and store their token ids."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_path", help="a new folder for the ids")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir).write.parquet(arguments.output_path)
