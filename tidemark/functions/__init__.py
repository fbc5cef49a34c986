"""Column functions: JSON envelope decoding and lenient scalar readers."""

from tidemark.functions.coerce import (
    lenient_int, lenient_long, lenient_text, lenient_timestamp, strict_key_text,
    epoch_millis, ntz_as_utc, wrap_int32,
)
from tidemark.functions.envelope import decode, usable, with_fields, REJECT_REASONS

__all__ = [
    "lenient_int", "lenient_long", "lenient_text", "lenient_timestamp", "strict_key_text",
    "epoch_millis", "ntz_as_utc", "wrap_int32", "decode", "usable", "with_fields", "REJECT_REASONS",
]
