"""Predefined queries over the corpus tables in a data directory, each stored as `<name>.parquet`.

- `documents`: `doc_id`, `text`, `lang`, `source` and `n_chars`.
- `labels`: `quality` and `toxic` flags for a subset of the documents.
- `benchmark`: the `item_id` and `text` of test items that must be excluded from training.
- `embeddings`: a `vec_id` and its `embedding`.
- `pages`: the `page_id` and `url` of crawled pages.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.literals import create_literal_df
from tillwright.llm import (
    decontamination,
    language,
    quality,
    repeats,
    secret_scan,
    sharding,
    simhash,
    tokens,
    top_k,
    url_filter,
)
from tillwright.llm.frames import checkpoint_and_release_shuffle, text_bytes
from tillwright.queries.data import table_path
from tillwright.sources.parquet import repartition_if_small
from tillwright.storage import new_scratch_dir

# Crawl policy rules as (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

JUNK, TOXIC, CLEAN = range(3)


def load_reference_sql(query_name: str) -> str:
    """Load the DuckDB SQL used to cross-check a query's result. Only queries expressible in SQL are in `sql/`."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, return the top 20 other vectors by inner product, with components quantised to 1/64."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * 64
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantise).alias("vector")
    )
    queries = vectors.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return top_k.search(top_k.build_index(vectors), queries, k=20, skip_own=True)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    return build_token_table(read_documents(spark, data_dir))


def build_token_table(docs: DataFrame) -> DataFrame:
    """Tokenise documents with the default model into a training table: `doc_id`, `ids`, `n_tokens` and `lossless`."""
    encoded = tokens.with_tokens(docs, tokens.load_model(docs.sparkSession))
    token_count = F.coalesce(F.array_size("tokens.ids"), F.lit(0)).cast("long")
    return encoded.select(
        "doc_id", "tokens.ids", token_count.alias("n_tokens"), "tokens.lossless"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's crawl policy verdict and the matching rule. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages")
    index_path = new_scratch_dir(spark, "url-rules")
    url_filter.build_rule_index(
        create_literal_df(spark, URL_RULES, "host string, path string, verdict string"),
        index_path,
    )
    return url_filter.with_url_verdict(pages, index_path).select(
        "page_id", "url_verdict.*"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is in duplicate substrings of 200 bytes or more, and a digest of the rest."""
    n_bytes = F.length(text_bytes()).cast("long")
    return repeats.with_repeats_removed(
        read_documents(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("deduplicated.kept")).alias("n_removed"),
        F.size("deduplicated.removed").cast("long").alias("n_spans"),
        F.sha2("deduplicated.kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document leaks benchmark items, which ones, and whether any appear with changed values."""
    docs_with_leaks = decontamination.with_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return docs_with_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.coalesce(F.array_max("leaks.share"), F.lit(0.0)).alias("largest_share"),
        F.array_contains("leaks.reparameterised", True).alias("reparameterised"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong matches, and all its reported spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return secret_scan.with_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_matches(detector.kind)
            for detector in secret_scan.DETECTORS
            if detector.strong
        ),
        F.sha2(format_spans(F.filter("secrets", lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map the two flags to ordinal grades: junk < well-formed but toxic < clean. Null if a required flag is null."""
    well_formed_grade = F.when(F.col("toxic") == 1, TOXIC).when(
        F.col("toxic") == 0, CLEAN
    )
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, well_formed_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it passes the filter."""
    docs = read_documents(spark, data_dir)
    model = quality.train_grade_model(
        docs, ratings_from_labels(read_table(spark, data_dir, "labels"))
    )
    return quality.with_grade(docs, model, min_grade=CLEAN).selectExpr(
        "doc_id",
        "grade.expected AS expected_grade",
        "grade.tail AS p_clean",
        "grade.tail >= 0.5 AS keep",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards of near-equal byte size. `slot` is its position within the shard.

    Shards are balanced by bytes, as recorded in `law`, so ids alone do not determine where a document would move if a
    shard were added. `grown_shard` is therefore null: adding a shard requires updating the stored shard map.
    """
    weighted_docs = sharding.with_weights(read_table(spark, data_dir, "documents"))
    records = checkpoint_and_release_shuffle(
        weighted_docs.select(
            "doc_id", "size", "text_hash", F.crc32(text_bytes()).alias("text_crc32")
        )
    )
    shard_map = sharding.plan_shards(
        records, new_scratch_dir(spark, "shard-map"), shards=16
    )
    return sharding.build_shard_manifest(
        sharding.with_shard(records, shard_map), ["text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(shard_map.version).alias("map_version"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word-shingle SimHash and its connected component's minimum id (Hamming radius 3)."""
    groups = simhash.find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, radius=3
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to evaluate the profiles."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.with_language(
        docs, language.train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )
