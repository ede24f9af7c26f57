"""Metadata columns added by JSON line parsing, and helpers that use them to inspect a record's keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.events import REQUIRED_FIELDS

# True if the line is not exactly one JSON object.
MALFORMED_COLUMN = "_malformed"

# Keys outside the event schema: a struct of the requested keys, or a map of all of them.
EXTRA_COLUMN = "_extra"

# The result of `json_text.parse_skeleton`, populated only for the few records whose parsed text is ambiguous. When
# it is null, the record is treated like a table row: null means missing and text values are strings.
SKELETON_COLUMN = "_outline"


def is_absent(key: str) -> Column:
    """Check whether the key is missing from the record. A required field set to JSON null counts as present."""
    return F.col(key).isNull() & ~F.map_contains_key(SKELETON_COLUMN, key).eqNullSafe(
        True
    )


def absent_keys(keys: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Return the `keys` missing from the record as a comma-separated string."""
    return F.concat_ws(",", *(F.when(is_absent(key), key) for key in keys))


def get_non_string_json(key: str) -> Column:
    """Return the JSON text of a non-string value that was read as a string, such as `true` or `20260301`, else null."""
    value = F.col(SKELETON_COLUMN)[key]
    return F.when(value != "", value)
