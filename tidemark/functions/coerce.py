"""Lenient readers of JSON scalars, as column expressions.

Each reader takes a field of a parsed record as a ``VariantType`` column
(readers that must tell numbers from text also take its variant type name,
from ``schema_of_variant``) and returns a typed column.  Everything stays in JVM expressions inside whole-stage codegen.

Conventions shared with common JSON tree readers:

* text: a string's content exactly; a number or boolean as its JSON text;
  an object or array as the empty string; missing or JSON null as null.
* integers: fractions truncate toward zero, numeric text is trimmed and
  parsed, booleans give 1 or 0, anything else gives 0.  Beyond 32 bits, a
  JSON integer keeps its low 32 bits, text of digits gives 0 and a fraction
  gives the nearest limit; JSON integers beyond 64 bits count as junk.
* datetimes: a JSON number is epoch milliseconds; text must be exactly
  ``yyyy-MM-dd HH:mm:ss`` naming a real wall-clock time, read in a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+\z"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATETIME_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
# The most epoch milliseconds that a timestamp in microseconds can hold.
_MAX_EPOCH_MS = (2**63 - 1) // 1000
# Numbers that a variant may spell otherwise than the record does.
_RESPELLED = r"^(-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?|-?Infinity)\z"
_MIN_INT, _MAX_INT = -(2**31), 2**31 - 1
# A fraction beyond the digits that the decimal cast keeps would round instead of being cut.
_LONG_FRACTION = r"^([+-]?[0-9]*\.[0-9]{10})[0-9]+\z"


def field(record: Column, name: str) -> Column:
    """The variant value of a top-level field; SQL null when absent."""
    return F.try_variant_get(record, f"$.{name}", "variant")


def variant_type(value: Column) -> Column:
    """Type name of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, OBJECT<..>, ARRAY<..>, VOID."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    """True for a JSON object (cheap: a cast to an empty struct)."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def is_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>").isNotNull()


def present(value: Column) -> Column:
    """Present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def java_trim(text: Column) -> Column:
    """Trim control characters and spaces (code points up to U+0020) at both ends."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def _text_to_long(text: Column) -> Column:
    """Trimmed numeric text as a long, fractions truncated toward zero; null if not a number.

    One cast through a wide decimal accepts signs, fractions and exponents
    and yields null for junk or values beyond 64 bits.
    """
    cut = F.regexp_replace(java_trim(text), _LONG_FRACTION, "$1")
    return cut.try_cast("decimal(38,10)").try_cast("bigint")


def wrap_int32(value: Column) -> Column:
    """Keep the low 32 bits of a long as a signed int (4294967297 gives 1)."""
    low = value.bitwiseAND(F.lit(0xFFFFFFFF)).bitwiseXOR(F.lit(0x80000000))
    return (low - F.lit(0x80000000)).cast("int")


def lenient_long(value: Column) -> Column:
    """Lenient 64-bit integer; missing or JSON null gives null, junk gives 0.

    A variant read as ``bigint`` already truncates fractions and maps
    booleans to 1 or 0; text that does not cast directly (fractions,
    exponents, control characters) goes through a trimmed decimal cast.
    """
    return F.when(present(value), F.coalesce(
        F.try_variant_get(value, "$", "bigint"),
        _text_to_long(F.try_variant_get(value, "$", "string")),
        F.lit(0).cast("bigint")))


def _beyond_int(value: Column, whole: Column) -> Column:
    """A 32-bit integer from a value that isn't one itself; ``whole`` is the value read as a long."""
    kind = variant_type(value)
    text = F.when(kind == "STRING", java_trim(F.try_variant_get(value, "$", "string")))
    number = F.when(text.isNull(), F.try_variant_get(value, "$", "double")).when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))
    cut = F.coalesce(F.coalesce(_text_to_long(text), whole).cast("double"), number)
    return (F.when(kind == "BIGINT", wrap_int32(whole))
            .when(text.rlike(_INT_TEXT), F.coalesce(text.try_cast("int"), F.lit(0)))
            .when(whole.isNull() & kind.rlike(r"^DECIMAL\([0-9]+,0\)"), 0)
            .when(cut.isNull(), 0)
            .otherwise(F.greatest(F.lit(float(_MIN_INT)), F.least(F.lit(float(_MAX_INT)), cut)).cast("int")))


def lenient_int(value: Column, default: int | None = None, whole: Column | None = None) -> Column:
    """Lenient 32-bit integer; missing or JSON null gives ``default``.  ``whole`` is the value already read as a long."""
    whole = F.try_variant_get(value, "$", "bigint") if whole is None else whole
    return (F.when(~present(value), F.lit(default).cast("int")).when(whole.between(_MIN_INT, _MAX_INT), whole.cast("int"))
            .otherwise(_beyond_int(value, whole)))


def lenient_text(value: Column, written: Column | None = None, text: Column | None = None) -> Column:
    """Any scalar as its text; containers give ""; missing or JSON null give null.

    A variant keeps a number's value, not how it was written (``7.0`` reads as ``7``).  ``written`` gives
    the field's text from the record itself and is read only for such numbers.  ``text`` is the value already
    read as a string.
    """
    text = F.try_variant_get(value, "$", "string") if text is None else text
    container = (text.startswith("{") | text.startswith("[")) & (is_object(value) | is_array(value))
    found = (F.when(~present(value), F.lit(None).cast("string"))
             .when(container, F.lit("")))
    if written is not None:
        found = found.when(text.rlike(_RESPELLED) & ~variant_type(value).isin("STRING", "BIGINT"), F.coalesce(written, text))
    return found.otherwise(text)


def lenient_timestamp(value: Column, t: Column, zone: str = "UTC", millis: Column | None = None) -> Column:
    """A JSON number as epoch milliseconds, or exact ``yyyy-MM-dd HH:mm:ss`` text in ``zone``.

    ``millis`` is the value already read as a long.
    """
    millis = F.try_variant_get(value, "$", "bigint") if millis is None else millis
    text = F.try_variant_get(value, "$", "string")

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    wall = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                part(18, 2), F.lit(zone))
    return (F.when(_is_number(t) & (F.abs(millis) <= F.lit(_MAX_EPOCH_MS)), F.timestamp_millis(millis))
            .when((t == "STRING") & text.rlike(_DATETIME_TEXT), wall))


def strict_key_text(value: Column, t: Column) -> Column:
    """Key text of a JSON integer or of a string of an optional sign and digits within 64 bits.

    Fractional numbers (``100234.0``), booleans, other text and null give null.
    """
    text = F.try_variant_get(value, "$", "string")
    return (F.when(t == "BIGINT", F.try_variant_get(value, "$", "bigint").cast("string"))
            .when((t == "STRING") & text.rlike(_INT_TEXT) & text.try_cast("bigint").isNotNull(), text))


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of an instant (truncated)."""
    return F.unix_millis(ts)


def ntz_as_utc(ts: Column) -> Column:
    """A zone-less wall-clock timestamp read as UTC, as an instant (independent of the session zone)."""
    return F.make_timestamp(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.minute(ts),
                            F.extract(F.lit("SECOND"), ts), F.lit("UTC"))
