"""Whitespace stripping, event type normalization and ID format validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.events import EVENT_TYPES

# Unicode White_Space and the separators U+001C to U+001F. Spark's `trim` removes only the ASCII space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Patterns end in \z because $ would accept a trailing newline. Possessive quantifiers prevent
# backtracking and stack overflows on very long values.
PADDING_PATTERN = "[" + "".join(f"\\u{ord(char):04x}" for char in WHITESPACE) + "]*+"
_EVENT_ID_PATTERN = (
    rf"\Ae{PADDING_PATTERN}[+-]?\p{{Nd}}++(?:_\p{{Nd}}++)*+{PADDING_PATTERN}\z"
)
_USER_ID_PATTERN = r"\Au\p{Nd}++\z"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name. Names derived from the data may contain dots or backticks."""
    return F.col(quote_identifier(name))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalized(text: Column) -> Column:
    """Strip and lowercase the text, preserving nulls."""
    return F.lower(strip_whitespace(text))


def normalize_event_type(event_type: Column) -> Column:
    """Normalize the event type, with a fast path for the common case where it is already canonical."""
    return F.when(event_type.isin(*EVENT_TYPES), event_type).otherwise(
        normalized(event_type)
    )


def is_event_id(text: Column) -> Column:
    """Check whether the text is `e` followed by an integer, allowing padding, a sign and underscore separators."""
    return text.rlike(_EVENT_ID_PATTERN)


def is_user_id(text: Column) -> Column:
    """Check whether the text is `u` followed only by digits."""
    return text.rlike(_USER_ID_PATTERN)
