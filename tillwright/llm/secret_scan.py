"""Credential detection and redaction, including multi-part credentials that are only detectable by proximity.

A strong match is always reported. A weak match, such as a username, a short password or a host, is reported only if
a complementary match is nearby in the same scope: a secret for an identifier or endpoint, and either of those for
a secret. A scope ends at a blank line, a `[section]` header or a `---` separator.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.llm.frames import (
    TEXT_KEY,
    slices_outside_spans,
    checkpoint_and_release_shuffle,
    unique_column_name,
    text_key_columns,
    text_or_empty,
    with_findings,
)


@dataclass(frozen=True)
class Detector:
    """A rule that finds leftmost, non-overlapping matches of the Java regex `pattern`, filtered by regex `requires`.

    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    is_secret: bool
    strong: bool = False
    requires: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

DETECTORS = (
    Detector(
        "assign",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        is_secret=True,
        strong=True,
        requires=r"""^[^:=]*+[:=]\x20*+["']?+.{12}""",
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}", is_secret=False, strong=True),
    Detector("hex", r"[0-9a-f]{16,}", is_secret=True, strong=True),
    Detector(
        "password",
        rf"""(?i)(?:p(?:ass(?:word|wd|phrase)?|wd)|secret|token|key){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}+"""
        r"|(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{1,256}+(?=@)",
        is_secret=True,
    ),
    Detector(
        "opaque",
        r"[A-Za-z0-9+/_-]{20,}+={0,2}",
        is_secret=True,
        requires=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*\d)",
    ),
    Detector(
        "identifier",
        rf"(?i:user(?:[_ ]?(?:name|id))?|login|uid|(?:client|account|app|tenant|key)[_ -]?s?id){_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}+"
        r"|ASIA[A-Z0-9]{16}|(?<=://)[^\s:/@]{1,64}+(?=:[^\s/@]{1,256}+@)",
        is_secret=False,
    ),
    Detector(
        "endpoint",
        rf"(?:\b[a-z][a-z0-9+]{{1,15}}+://[\w.-]++|(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]++"
        r"|(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}+(?!\d))(?::\d{1,5}+)?+(?!:\S|@)",
        is_secret=False,
    ),
)

_SCOPE_END_DETECTOR = Detector(
    "", r"\n(?:[\x20\t\r]*+\n|\[[^\]\n]{1,80}+\]|---)", is_secret=False
)


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _select_by_detector(values: Sequence[Column]) -> Column:
    """Select the value at the row's `detector` index. The other values are not evaluated."""
    return F.coalesce(
        *(
            F.when(F.col("detector") == index, value)
            for index, value in enumerate(values)
        )
    )


def _find_candidate_matches(
    docs: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return the candidate matches that satisfy `requires`, with their `scope` and code point and byte offsets."""
    detectors, text = [*detectors, _SCOPE_END_DETECTOR], F.col("text")
    match_exprs = {
        f"found_{i}": F.regexp_extract_all(text, F.lit(detector.pattern), 0)
        for i, detector in enumerate(detectors)
    }
    secret_cols = [
        name for name, detector in zip(match_exprs, detectors) if detector.is_secret
    ]
    unconditional_exprs = {
        name: match_exprs[name]
        for name, detector in zip(match_exprs, detectors)
        if detector.is_secret or detector.strong
    }
    # Matches cannot be linked in a text without a secret, so the remaining patterns are skipped for most texts.
    has_secret = F.size(F.concat(F.array(), *secret_cols)) > 0
    match_arrays = F.array(
        *(
            (
                F.col(name)
                if name in unconditional_exprs
                else F.when(has_secret, match_exprs[name])
            )
            for name in match_exprs
        )
    )
    matches = (
        docs.select(*text_key_columns(), _valid_utf8_text().alias("text"))
        .withColumns(unconditional_exprs)
        .select(
            *TEXT_KEY, "text", F.posexplode(match_arrays).alias("detector", "match")
        )
        .filter(F.size("match") > 0)
        .withColumn(
            "gap",
            _select_by_detector(
                [F.split(text, detector.pattern) for detector in detectors]
            ),
        )
        .select(
            *TEXT_KEY,
            "detector",
            F.posexplode(F.arrays_zip("gap", "match")).alias("number", "pair"),
        )
        .select(*TEXT_KEY, "detector", "number", "pair.*")
        .filter("match IS NOT NULL")
    )
    lengths = matches.select(
        *TEXT_KEY,
        "detector",
        "number",
        _select_by_detector(
            [F.col("match").rlike(detector.requires) for detector in detectors]
        ).alias("accepted"),
        *(F.length(name).alias(name) for name in ("gap", "match")),
        *(F.octet_length(name).alias(f"byte_{name}") for name in ("gap", "match")),
    ).distinct()
    # A match's end offset is the running sum of the gap and match lengths up to and including it.
    running_window = (
        Window.partitionBy(*TEXT_KEY, "detector")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = lengths.repartition(*TEXT_KEY)
    for prefix in ("", "byte_"):
        spans = spans.withColumn(
            f"{prefix}end",
            F.sum(F.expr(f"{prefix}gap + {prefix}match"))
            .over(running_window)
            .cast("int"),
        )
        spans = spans.withColumn(
            f"{prefix}start", F.col(f"{prefix}end") - F.col(f"{prefix}match")
        )
    is_scope_end = F.col("detector") == len(detectors) - 1
    scoped_spans = spans.withColumn(
        "scope",
        F.count_if(is_scope_end).over(Window.partitionBy(*TEXT_KEY).orderBy("start")),
    )
    detector_cols = (
        F.lit([getattr(detector, field) for detector in detectors])[
            F.col("detector")
        ].alias(field)
        for field in ("kind", "is_secret", "strong")
    )
    return scoped_spans.filter(~is_scope_end & F.col("accepted")).select(
        *TEXT_KEY,
        "start",
        "detector",
        "end",
        *detector_cols,
        "byte_start",
        "byte_end",
        "scope",
    )


def find_secrets(
    docs: DataFrame, reach: int = 256, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return one row per reported span of each document (`doc_id`, `text_hash`), without the secret values.

    `start` and `end` are 0-based code point offsets, `byte_start` and `byte_end` are UTF-8 byte offsets, and ends are
    exclusive. `detector` is the index into `detectors`. `linked` is true if a non-overlapping complementary match is
    within `reach` code points in the same scope. Weak spans contained in a strong span are dropped. Null and empty
    texts produce no rows, duplicate rows count once, and null ids are handled like any other id.
    """
    if reach < 1:
        raise ValueError("reach must be positive.")
    candidates = checkpoint_and_release_shuffle(
        _find_candidate_matches(docs, detectors)
    )

    def explode_to_bins(margin: int) -> DataFrame:
        """Emit a row per bin of `reach` code points that a match overlaps, so the range join only pairs neighbours."""
        bins = F.expr(
            f"sequence((start - {margin}) DIV {reach}, (end + {margin}L) DIV {reach})"
        )
        return candidates.withColumn("cell", F.explode(bins))

    join_key = F.struct(*TEXT_KEY, "scope", "cell")
    neighbours = explode_to_bins(0).select(
        join_key.alias("meeting"),
        F.struct("start", "end", "is_secret", "strong").alias("other"),
    )
    gap = F.expr("greatest(other.start - end, start - other.end)")
    is_linked = F.expr("is_secret != other.is_secret") & gap.between(0, reach)
    is_enclosed = F.expr("other.strong AND other.start <= start AND end <= other.end")
    return (
        explode_to_bins(reach)
        .join(neighbours, join_key == F.col("meeting"))
        .groupBy(*candidates.columns)
        .agg(
            F.bool_or(is_linked).alias("linked"),
            F.bool_or(is_enclosed).alias("enclosed"),
        )
        .filter("strong OR linked AND NOT enclosed")
        .drop("is_secret", "enclosed")
    )


def with_secrets(
    docs: DataFrame, reach: int = 256, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add `secrets`, an array of each document's `find_secrets` rows, sorted by start and then by detector."""
    return with_findings(docs, find_secrets(docs, reach, detectors), "secrets")


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    reach: int = 256,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Replace spans in `text` with `mask`, merging overlapping or adjacent ones. Other texts and nulls are unchanged."""
    span_window = Window.partitionBy(*TEXT_KEY).orderBy("byte_start", "detector")
    prev_max_end = F.max("byte_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        find_secrets(docs, reach, detectors)
        .withColumn("opens", F.col("byte_start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(span_window))
        .groupBy(*TEXT_KEY, "run")
        .agg(F.min("byte_start").alias("start"), F.max("byte_end").alias("end"))
    )
    spans = F.col(spans_col := unique_column_name(docs, "spans"))
    masked = F.array_join(
        slices_outside_spans(
            _valid_utf8_text().cast("binary"), spans["start"], spans["end"]
        ),
        mask,
    )
    text = F.when(F.size(spans) > 0, masked).otherwise(F.col("text"))
    return (
        with_findings(docs, merged_spans, spans_col)
        .withColumn("text", text)
        .drop(spans_col)
    )
