"""Detect benchmark contamination in a corpus, even when an item's numbers, names and units have been changed.

Texts are tokenized into templates, in which each number, name and unit is replaced by a typed *slot*. Sliding windows
over the document templates are hash-joined with the benchmark's. Matching windows with the same relative offset
between a document and an item form an *alignment*, which counts only if its slot bindings are consistent: each value
in the item maps to a single value in the document, and distinct names remain distinct.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.frames import (
    TEXT_KEY,
    checkpoint_and_release_shuffle,
    unique_column_name,
    text_key_columns,
    text_or_empty,
    with_findings,
)
from tillwright.operators.joins import lookup_join
from tillwright.operators.projection import with_column_no_pushdown

# English words that are capitalized at the start of a sentence and must not be treated as names.
SENTENCE_STARTERS = """
    After All An And Are As At Before But By Calculate Can Did Do Does Each Every Find For From Given He Her His How If
    In Is It Its Let No Now Of On Or She Since So Suppose That The Their Then There These They This To Was We What When
    Where Which While Who Why With You
""".split()

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion. Each also matches with a plural "s".
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft
    yard mile mg g kg milligram gram kilogram ton tonne ounce oz pound lb ml milliliter millilitre liter litre cup pint
    quart gallon second minute hour day week month year mph kph cent dollar euro yen rupee percent degree
""".split()

# Slot type codes used in templates. All other words are encoded as negative hashes.
_NUMBER, _NAME, _UNIT = range(3)

_SENTENCE_STARTER_PATTERN = "|".join(
    [*SENTENCE_STARTERS, *map(str.title, NUMBER_WORDS)]
)
_NAME_WORD_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?:{_SENTENCE_STARTER_PATTERN})(?!\p{{L}}))[\p{{L}}\p{{M}}]++"
_TOKEN_PATTERN = "|".join(
    [
        r"\p{Ll}[\p{L}\p{M}]*+",
        rf"(?! )(?:{_NAME_WORD_PATTERN}(?:\s{_NAME_WORD_PATTERN}){{0,3}}",
        r"\p{N}++(?:[.,:/]\p{N}++){0,5}",
        r"[%°\p{Sc}]",
        r"(?=\p{L})(?:[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|[\p{L}\p{M}]++))",
    ]
)

# A window with fewer non-slot words would match any numeric table, so it must match on its literal tokens instead.
_MIN_WORDS = 3

# The prefilter is a bitmap of 2**26 hash buckets, stored in at most 2**20 rows regardless of the benchmark size.
_PREFILTER_SHIFT = 44


def _canonicalize_token(token: Column) -> Column:
    lowered = F.lower(token)
    slot_types = dict.fromkeys(NUMBER_WORDS, _NUMBER) | {
        unit + suffix: _UNIT for unit in UNITS for suffix in ("", "s")
    }
    word_symbol = F.when(
        ~lowered.isin(*slot_types), F.xxhash64(lowered).bitwiseOR(-(1 << 63))
    ).otherwise(F.when(lowered.isin(NUMBER_WORDS), _NUMBER).otherwise(_UNIT))
    return (
        F.when(token.between("a", "{"), word_symbol)
        .when(token.rlike(f"^{_NAME_WORD_PATTERN}"), _NAME)
        .when(token.rlike(r"^\p{L}"), word_symbol)
        .when(token.rlike(r"^\p{N}"), _NUMBER)
        .otherwise(_UNIT)
    )


def _build_templates(
    df: DataFrame, text: Column, *passthrough_columns: Column | str
) -> DataFrame:
    tokenized = df.select(
        *passthrough_columns,
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0).alias("tokens"),
    )
    return tokenized.withColumn("template", F.transform("tokens", _canonicalize_token))


def _slice_window(name: str) -> Column:
    return F.slice(name, F.col("place") + 1, F.col("width"))


def _explode_windows(templates: DataFrame, max_width: int) -> DataFrame:
    """Explode templates into sliding windows of `width` tokens, each with its offset (`place`), `symbols` and `hash`."""
    positions = F.expr(
        "explode(CASE WHEN size(template) >= width THEN sequence(0, size(template) - width) END)"
    )
    word_count = F.expr(
        " + ".join(f"if(get(symbols, {i}) < 0, 1, 0)" for i in range(max_width))
    )
    literal_hash = F.xxhash64(F.lower(F.array_join(_slice_window("tokens"), " ")))
    windows = templates.withColumn("place", positions).withColumn(
        "symbols", _slice_window("template")
    )
    return with_column_no_pushdown(
        windows,
        "hash",
        F.when(word_count >= _MIN_WORDS, F.xxhash64("symbols")).otherwise(literal_hash),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, min_item_tokens: int
) -> tuple[DataFrame, list[int]]:
    """Return all benchmark windows and their distinct widths. An item shorter than `window` yields a single window."""
    # Names cannot be detected in all-uppercase or all-lowercase copies, so also index a caseless variant of each item.
    variants = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    variants = variants.selectExpr(
        "item_id", "stack(2, false, text, true, lower(text)) AS (caseless, text)"
    )
    items = _build_templates(
        variants,
        F.col("text"),
        "item_id",
        F.struct("caseless", F.xxhash64("text")).alias("form"),
    )
    items = with_column_no_pushdown(
        items, "width", F.least(F.size("tokens"), F.lit(window))
    )
    windows = _explode_windows(
        items.filter(F.col("width") >= min_item_tokens), window
    ).select(
        "hash",
        "item_id",
        "form",
        "width",
        "symbols",
        F.size("tokens").alias("item_size"),
        F.col("place").alias("item_place"),
        _slice_window("tokens").alias("item_tokens"),
    )
    windows = checkpoint_and_release_shuffle(windows)
    return windows, sorted(windows.agg(F.collect_set("width")).first()[0]) or [window]


def _join_windows(
    docs: DataFrame, item_windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Join document windows to item windows. A broadcast bitmap drops nearly all non-matches before the shuffle."""
    word_index = F.shiftrightunsigned("hash", _PREFILTER_SHIFT)
    bit_mask = F.expr("shiftleft(1L, int(hash & 63))")
    bitmap = item_windows.groupBy(word_index.alias("cell")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    templates = _build_templates(docs, text_or_empty(), *text_key_columns()).withColumn(
        "width", F.explode(F.lit(widths))
    )
    doc_windows = _explode_windows(templates, max(widths))
    prefiltered = doc_windows.join(
        F.broadcast(bitmap),
        (word_index == F.col("cell")) & (bit_mask.bitwiseAND(F.col("bits")) != 0),
        "semi",
    )
    candidates = prefiltered.select(
        *TEXT_KEY, "place", "hash", _slice_window("tokens").alias("tokens")
    )
    return lookup_join(candidates, item_windows, ["hash"], "inner")


def _filter_consistent_windows(matches: DataFrame) -> DataFrame:
    """Keep windows that belong to a consistent alignment or have no changed slot values."""

    def bind_slot(symbol: Column, index: Column) -> Column:
        item_value, doc_value = (
            F.lower(F.col(column)[index]) for column in ("item_tokens", "tokens")
        )
        return F.struct(
            symbol.alias("type"), item_value.alias("was"), doc_value.alias("now")
        )

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    bindings = matches.withColumn(
        "slots",
        F.filter(F.transform("symbols", bind_slot), lambda slot: slot["type"] >= 0),
    )
    has_changed_slot = F.exists("slots", lambda slot: slot.was != slot.now)
    pair_keys = [*TEXT_KEY, "item_id", "form", "width", "item_size"]
    alignments = bindings.groupBy(*pair_keys, F.col("place") - F.col("item_place")).agg(
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
        F.collect_set(F.struct("item_place", has_changed_slot.alias("changed"))).alias(
            "windows"
        ),
    )
    name_slots = F.filter("slots", lambda slot: slot["type"] == _NAME)
    # Name consistency cannot be verified for the caseless variant.
    is_consistent = (
        ~F.col("form.caseless")
        & all_distinct(F.col("slots.was"))
        & all_distinct(name_slots["now"])
    )
    flagged = alignments.withColumn("consistent", is_consistent)
    return flagged.select(*pair_keys, "consistent", F.inline("windows")).filter(
        "consistent OR NOT changed"
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_share: float = 0.7,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Return one row for each document (`doc_id`, `text_hash`) and each `benchmark` item (`item_id`) that it leaks.

    An item is leaked if matching windows of `window` tokens cover at least `min_tokens` of its tokens, or a fraction
    of at least `min_share`. Each row reports the covered count (`tokens`), the covered fraction (`share`), and whether
    part of the item appears only with substituted values (`reparameterised`). Case, punctuation and whitespace are
    ignored. Items with fewer than `min_item_tokens` tokens are indistinguishable from common phrases and never match,
    nor do null or empty texts. Duplicate rows count once, and null IDs are treated like any other ID.
    """
    if not 0 < min_item_tokens <= window:
        raise ValueError("min_item_tokens must be from 1 to window.")
    windows = _filter_consistent_windows(
        _join_windows(
            docs, *_build_benchmark_windows(benchmark, window, min_item_tokens)
        )
    )
    variant_matches = windows.groupBy(
        *TEXT_KEY, "item_id", "form", "width", "item_size"
    ).agg(
        F.sort_array(F.collect_set("item_place")).alias("places"),
        F.size(F.collect_set(F.when(~F.col("changed"), F.col("item_place")))).alias(
            "unchanged"
        ),
    )
    new_token_counts = F.transform(
        "places",
        lambda position, i: F.least("width", position - F.get("places", i - 1)),
    )
    coverage = variant_matches.withColumn(
        "tokens", F.aggregate(new_token_counts, F.lit(0), lambda acc, x: acc + x)
    ).withColumns(
        {
            "share": F.expr("tokens / item_size"),
            "reparameterised": F.size("places") > F.col("unchanged"),
        }
    )
    return (
        coverage.filter((F.col("tokens") >= min_tokens) | (F.col("share") >= min_share))
        .groupBy(*TEXT_KEY, "item_id")
        .agg(F.max(F.struct("share", "tokens", "reparameterised")).alias("best"))
        .select(*TEXT_KEY, "item_id", "best.*")
    )


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, name: str = "leaks", **thresholds: float
) -> DataFrame:
    """Add an array of each document's `find_leaks` results, empty if it has none. `thresholds` are passed through."""
    return with_findings(docs, find_leaks(docs, benchmark, **thresholds), name)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Drop documents that leak any benchmark item, leaving the remaining rows unchanged."""
    leaks_column = unique_column_name(docs, "leaks")
    return (
        with_leaks(docs, benchmark, leaks_column, **thresholds)
        .filter(F.size(leaks_column) == 0)
        .drop(leaks_column)
    )
