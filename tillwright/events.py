"""Commerce event definitions: fields, event types, schema and the reporting time zone."""

FIELDS = ("event_id", "user_id", "event", "amount", "ts")

# Keys required in every record, in the order they are reported when missing.
REQUIRED_FIELDS = ("event_id", "user_id", "event", "ts")

EVENT_TYPES = ("view", "purchase", "refund")

BUSINESS_ZONE = "Asia/Bangkok"

# Fallback UTC offset for timestamps sent without one, when no other offset is known.
BUSINESS_OFFSET_MINUTES = 7 * 60

# Partition value for rows that have no valid date.
UNKNOWN_DATE = "unknown"

# Schema of a raw event log, parsed into fields but not cleaned. `seq` is the input order.
EVENT_LOG_SCHEMA = "seq bigint, received_at timestamp, event_id string, user_id string, event string, amount string, ts string"
