"""Decoding change envelopes: parse once, classify, pick the row image and op.

A change record's ``value`` is JSON text: an envelope ``{"before", "after",
"op", ...}``, a bare row, or something unusable.  :func:`decode` parses each
record exactly once into a ``VariantType`` and derives everything else from
that parse.  The parse sits behind a one-element generator, so predicates on
derived columns cannot be pushed below it and re-run the parse.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cache import built_once
from tidemark.functions.coerce import field, lenient_text, present, variant_type
from tidemark.session import prepare

# Reasons a record is unusable, in the order they are tested.
REJECT_REASONS = ("null_value", "empty", "unparseable", "json_null", "not_object")

ROOT = "_root"
DOC = "_doc"
IMAGE = "_image"

#: Where the record stands in its parse; see :func:`_parse_column`.
_RECORD = "$[0]"


def _of_record(name: str, kind: str = "variant") -> Column:
    """A top-level field of the parsed record; SQL null when absent."""
    return F.try_variant_get(F.col(ROOT), f"{_RECORD}.{name}", kind)


def _record() -> Column:
    return F.try_variant_get(F.col(ROOT), _RECORD, "variant")


def _reject_reason() -> Column:
    """Why a record is unusable, or null for a JSON object.

    Objects are recognised first, so that only the few other records are looked at more closely.
    """
    value = F.col("value")
    whole = F.coalesce(F.try_variant_get(F.col(ROOT), "$[1]", "bigint") == F.xxhash64("value"), F.lit(False))
    is_record = F.try_variant_get(F.col(ROOT), _RECORD, "struct<>").isNotNull()
    return (F.when(value.isNull(), "null_value")
            .when(whole & is_record, F.lit(None).cast("string"))
            .when(value.rlike(r"^\s*$"), "empty")
            .when(~whole, "unparseable")
            .when(F.is_variant_null(_record()), "json_null")
            .otherwise("not_object"))


def _op_code(text: Column) -> Column:
    """The top-level ``op``: a string as is, another scalar as its JSON text, ``c`` when missing or null.

    ``text`` is the op read as a string, which no other kind of value spells like the usual codes.
    """
    op = _of_record("op")
    return (F.when(F.col(ROOT).isNull(), F.lit(None).cast("string")).when(text.isin("c", "u", "d", "r"), text)
            .when(~present(op), "c").otherwise(lenient_text(op, F.from_json("value", "op string")["op"])))


def written(name: str) -> Column:
    """A field of the row image as the record's text writes it, to read numbers that a variant spells otherwise."""
    record = F.from_json("value", f"after struct<`{name}`: string>, before struct<`{name}`: string>, `{name}` string")
    source = F.col("image_source")
    return (F.when(source == "after", record["after"][name]).when(source == "before", record["before"][name])
            .otherwise(record[name]))


@built_once
def _parse_column():
    """The value parsed as the first of two array elements, the second being its hash.

    The parser stops at the end of the first complete JSON value; text after it then breaks the array or
    takes the hash's place, so such a record isn't read as if it ended there.
    """
    sealed = F.concat(F.lit("["), F.col("value"), F.lit(","), F.xxhash64("value").cast("string"), F.lit("]"))
    return F.explode(F.array(F.try_parse_json(sealed))).alias(ROOT)


@built_once
def _reason_columns(columns: tuple[str, ...]):
    return [*columns, _reject_reason().alias("reason")]


@built_once
def _usable_columns(columns: tuple[str, ...]):
    return [*columns, "reason", F.when(F.col("reason").isNull(), F.col(ROOT)).alias(ROOT)]


@built_once
def _read_columns(columns: tuple[str, ...]):
    return [*columns, "reason", ROOT, _of_record("after").alias("_after"), _of_record("op", "string").alias("_op")]


@built_once
def _derived_columns(columns: tuple[str, ...], record: bool):
    op = _op_code(F.col("_op"))
    after, before = F.col("_after"), _of_record("before")
    return [
        *columns, "reason", F.col("reason").isNotNull().alias("rejected"), op.alias("op"), (op == "d").alias("is_delete"),
        F.when(F.col(ROOT).isNull(), F.lit(None).cast("string"))
         .when(present(after), "after").when(present(before), "before").otherwise("record")
         .alias("image_source"),
        *([_record().alias(DOC)] if record else []),
        F.when(present(after), after).when(present(before), before).otherwise(_record()).alias(IMAGE),
    ]


def decode(changes: DataFrame, record: bool = True) -> DataFrame:
    """Add the parsed record and its derived columns to each change.

    Added columns: ``reason`` and ``rejected`` (see :data:`REJECT_REASONS`),
    ``op``, ``is_delete`` (op exactly ``d``), ``image_source`` (``after``,
    ``before`` or ``record``), and the variants ``_doc`` (the record, null
    when rejected) and ``_image`` (the row image).  Without ``record``,
    ``_doc`` is left out: copying whole records costs about as much as
    parsing them.
    """
    prepare(changes.sparkSession)
    columns = tuple(changes.columns)
    parsed = changes.select("*", _parse_column())
    classified = parsed.select(*_reason_columns((*columns, ROOT))).select(*_usable_columns(columns))
    return fence(classified.select(*_read_columns(columns)).select(*_derived_columns(columns, record)))


def rejects(changes: DataFrame) -> DataFrame:
    """The unusable changes with their ``reason``, without reading anything else out of the others."""
    prepare(changes.sparkSession)
    columns = tuple(changes.columns)
    return changes.select("*", _parse_column()).select(*_reason_columns(columns)).where(F.col("reason").isNotNull())


def fence(df: DataFrame) -> DataFrame:
    """Evaluate the columns computed so far once, and stop later filters from being pushed below here.

    Catalyst pushes a filter below the projections that compute its inputs by
    substituting their expressions, so a filter on a derived column (a key
    read out of a JSON image) would re-evaluate the whole derivation.  Passing
    the row through a one-row generator keeps it computed once.
    """
    return df.select(_fence_column(tuple(df.columns)))


@built_once
def _fence_column(columns: tuple[str, ...]):
    return F.inline(F.array(F.struct(*columns)))


def usable(decoded: DataFrame) -> DataFrame:
    """Only records that are JSON objects."""
    return decoded.where(F.col("reason").isNull())


def with_fields(decoded: DataFrame, names: Iterable[str], typed: Iterable[str] = (),
                source: str = IMAGE, longs: Iterable[str] = (), texts: Iterable[str] = ()) -> DataFrame:
    """Add ``_v_<name>`` (variant value) for fields of ``source``, and ``_t_<name>`` (type name) for ``typed``.

    ``longs`` and ``texts`` are also read as such, into ``_n_<name>`` and ``_s_<name>``.  Reading a scalar out of a
    variant is slow, and the lenient readers look at it several times.
    """
    staged = decoded.select("*", *_field_columns(tuple(names), source))
    read = _read_columns_of(tuple(typed), tuple(longs), tuple(texts))
    return staged.select("*", *read) if read else staged


@built_once
def _field_columns(names: tuple[str, ...], source: str):
    return [field(F.col(source), n).alias(f"_v_{n}") for n in names]


@built_once
def _read_columns_of(typed: tuple[str, ...], longs: tuple[str, ...], texts: tuple[str, ...]):
    return [*[variant_type(v(name)).alias(f"_t_{name}") for name in typed],
            *[F.try_variant_get(v(name), "$", "bigint").alias(f"_n_{name}") for name in longs],
            *[F.try_variant_get(v(name), "$", "string").alias(f"_s_{name}") for name in texts]]


def v(name: str) -> Column:
    return F.col(f"_v_{name}")


def t(name: str) -> Column:
    return F.col(f"_t_{name}")


def n(name: str) -> Column:
    return F.col(f"_n_{name}")


def s(name: str) -> Column:
    return F.col(f"_s_{name}")
