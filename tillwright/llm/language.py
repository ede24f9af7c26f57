"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent character 1-, 2- and 3-grams of the lowercased words, each word padded with a space
on both sides. Frequency ties are broken by code point order. A document is assigned the language whose profile has
the smallest out-of-place distance to its own.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.batches import chunk_texts
from tillwright.llm.frames import text_bytes
from tillwright.operators.ordered import top_n_per_group

UNDETERMINED = "und"

# Every task holds all profiles in memory. A higher cardinality means the column does not contain language labels.
MAX_LANGUAGES = 500

# Maps each language to its n-grams, most frequent first.
Profiles = dict[str, list[str]]

_SPACE_CODE_POINT = ord(" ")
# Each n-gram is packed into one integer at 21 bits per code point, which preserves lexicographic order.
_NGRAM_BIT_SHIFTS = (42, 21, 0)
_CHUNK_SIZE = 1 << 20


def _pack_ngram(ngram: str) -> int:
    return sum(ord(char) << shift for char, shift in zip(ngram, _NGRAM_BIT_SHIFTS))


def _unpack_ngram(packed: int) -> str:
    return "".join(
        chr(packed >> shift & 0x1FFFFF) for shift in _NGRAM_BIT_SHIFTS
    ).rstrip("\0")


def _build_letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    if len(partial_counts) == 1:
        return partial_counts[0]
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_ngrams(text: bytes, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the full text in ascending order, and their counts."""
    code_points = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), np.uint32
    )
    in_word = is_letter[code_points]
    code_points = np.where(in_word, code_points, _SPACE_CODE_POINT)[
        in_word | np.concatenate([[True], in_word[:-1]])
    ]
    partial_counts = []
    for start in range(0, len(code_points), _CHUNK_SIZE):
        chunk = code_points[start : start + _CHUNK_SIZE + 2].astype(np.int64)
        non_space = chunk != _SPACE_CODE_POINT
        unigrams = chunk[:_CHUNK_SIZE] << _NGRAM_BIT_SHIFTS[0]
        bigrams = (
            unigrams[: len(chunk) - 1]
            | chunk[1 : _CHUNK_SIZE + 1] << _NGRAM_BIT_SHIFTS[1]
        )
        trigrams = bigrams[: len(chunk[2:])] | chunk[2:]
        partial_counts.append(
            np.unique(
                np.concatenate(
                    [
                        unigrams[non_space[:_CHUNK_SIZE]],
                        bigrams,
                        trigrams[non_space[1:-1]],
                    ]
                ),
                return_counts=True,
            )
        )
    return _merge_counts(partial_counts)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    is_letter = _build_letter_mask()
    for batch in batches:
        for lang in batch["lang"].unique():
            chunks = chunk_texts(
                batch["text"].filter(pc.equal(batch["lang"], lang)), _CHUNK_SIZE
            )
            ngrams, counts = _merge_counts(
                [
                    _count_ngrams(b" ".join(chunk.to_pylist()), is_letter)
                    for chunk in chunks
                ]
            )
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "uses": counts}
            )


def train_language_profiles(docs: DataFrame, size: int = 1000) -> Profiles:
    """Return the `size` most frequent n-grams for each `lang`, counted over the full text of every labeled row.

    Rows with a null `lang` or no letters are ignored, and duplicate rows are counted each time. Empty input produces
    no profiles.
    """
    labeled = docs.select(
        F.col("lang").cast("string"), text_bytes().alias("text")
    ).filter("lang IS NOT NULL")
    counts = labeled.mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, uses long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    ranked = top_n_per_group(totals, ["lang"], [F.desc("uses"), "gram"], size, "rank")
    ngrams_by_rank = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    rows = (
        ranked.groupBy("lang")
        .agg(ngrams_by_rank)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    return {lang: [_unpack_ngram(ngram) for ngram in ngrams] for lang, ngrams in rows}


def _identify_batches(
    profiles: Profiles, size: int, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    languages = sorted(profiles)
    is_letter = _build_letter_mask()
    packed_profiles = [
        np.array([_pack_ngram(ngram) for ngram in profiles[lang]], np.int64)
        for lang in languages
    ]
    max_penalty = max([size, *map(len, packed_profiles)])
    # The last entry is a sentinel for out-of-vocabulary n-grams.
    vocabulary = np.unique(np.concatenate([*packed_profiles, [np.iinfo(np.int64).max]]))
    ranks = np.full(
        (len(vocabulary), len(languages)),
        2 * max_penalty,
        np.min_scalar_type(2 * max_penalty),
    )
    for lang_index, ngrams in enumerate(packed_profiles):
        ranks[np.searchsorted(vocabulary, ngrams), lang_index] = np.arange(len(ngrams))

    def classify(text: bytes) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text, is_letter)
        if not languages or not len(ngrams):
            return UNDETERMINED, 0.0
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
        vocab_indices = np.searchsorted(vocabulary, doc_profile)
        vocab_indices[vocabulary[vocab_indices] != doc_profile] = -1
        distances = np.minimum(
            np.abs(ranks[vocab_indices].T - np.arange(len(doc_profile))), max_penalty
        ).sum(axis=1)
        return languages[distances.argmin()], 1 - distances.min() / (
            max_penalty * len(doc_profile)
        )

    for texts in batches:
        predictions = [classify(text.as_py()) for text in texts]
        yield pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )


def _predict_language(profiles: Profiles, size: int) -> Column:
    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _identify_batches(profiles, size, batches)

    return identify(text_bytes())


def with_language(docs: DataFrame, profiles: Profiles, size: int = 300) -> DataFrame:
    """Add a `language` struct with the predicted `lang` and its `score`. Reads only the text and requires no shuffle.

    Each of the text's `size` most frequent n-grams adds a penalty: the difference between its document and profile
    ranks, or the length of the longest profile if the language's profile lacks it. The score ranges from 0 (no known
    n-grams) to 1 (all ranks match). Ties are broken alphabetically by language. The result is `und` with a score of 0
    if the text is null, contains no letters, or there are no profiles.
    """
    return docs.withColumn("language", _predict_language(profiles, size))


def filter_by_language_score(
    docs: DataFrame, profiles: Profiles, min_score: float = 0.2, size: int = 300
) -> DataFrame:
    """Keep documents that score above `min_score`, dropping those with no letters or no similar profile."""
    return docs.filter(_predict_language(profiles, size)["score"] > min_score)
