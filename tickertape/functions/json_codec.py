"""Column builders that decode and encode the JSON carried by quote and rule messages.

Decoding follows one rule for every field: a key of exactly the field's name (case
matters) whose JSON value has the field's type gives the value; a missing key, JSON null,
a value of another type (a quoted number, for instance) or ``NaN`` gives NULL. A value that
is not one JSON object gives NULL in every field.

Fields are read by Spark's typed JSON reader, which settles nearly all of them. Where it blurs what the producer
wrote, as with ``1200.0`` in a whole-number field, the field is read once more as a variant. A variant keeps a value's
type and digits, but costs several times as much.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tickertape.schemas import ARCHIVE_PRICE

# An ISO-8601 date, or a date-time with ``Z`` or an offset.
_ISO_TIME = ("^[0-9]{4}-[0-9]{2}-[0-9]{2}"
             "(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?))?$")
# What the typed reader gives for a text may also have been written as a number, list, object or truth value.
_NOT_SURELY_TEXT = "^([-+0-9{\\[]|true$|false$|NaN$|INF$|Infinity$)"
_END = "_end_of_message"
_OPTIONS = {"allowSingleQuotes": "false"}
_TYPES = {"timestamp": "string"}


def message_text(value: Column) -> Column:
    """The message value as UTF-8 text (NULL stays NULL)."""
    return value.cast("string")


def _first_of_two(text: Column) -> Column:
    """The text as the first of two array elements.

    The reader stops at the end of the first value. Text behind an object then spoils the second element, which no
    producer writes by chance.
    """
    return F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]'))


def parse_fields(text: Column, fields: list[StructField]) -> Column:
    """``fields`` of a JSON text by the typed reader; give the result to :func:`only_object`."""
    columns = [f"{f.name}: {_TYPES.get(f.dataType.typeName(), f.dataType.simpleString())}" for f in fields]
    return F.from_json(_first_of_two(text), f"array<struct<{', '.join([*columns, f'{_END}: int'])}>>", _OPTIONS)


def only_object(parsed: Column) -> Column:
    """The struct of fields, NULL when the text was not exactly one JSON object."""
    return F.when((F.size(parsed) == 2) & F.get(parsed, F.lit(1))[_END].isNotNull(), F.get(parsed, F.lit(0)))


def as_variant(text: Column, name: str) -> Column:
    """A field as it was written. Use it in a branch that few rows take."""
    return F.get(F.from_json(_first_of_two(text), f"array<struct<{name}: variant>>", _OPTIONS), F.lit(0))[name]


def text_value(typed: Column, written: Column) -> Column:
    """A JSON string; NULL for any other type."""
    checked = F.when(F.schema_of_variant(written) == "STRING", F.try_variant_get(written, "$", "string"))
    return F.when(typed.rlike(_NOT_SURELY_TEXT), checked).otherwise(typed)


def _number(v: Column, to: str) -> Column:
    return F.when(~F.schema_of_variant(v).isin("STRING", "BOOLEAN"), F.try_variant_get(v, "$", to))


def double_value(typed: Column, written: Column) -> Column:
    """A JSON number. NaN and infinities, which could fire every rule of a ticker, are NULL."""
    return F.when(F.abs(typed) < F.lit(float("inf")), typed)


def price_as_written(typed: Column, written: Column) -> Column:
    """A JSON number rounded half up, from its digits as written, to the archive's decimal
    places; NULL when it has too many digits before the point.

    A double rounds alike unless it is large or lies close to the middle between two results."""
    to = f"decimal(38,{ARCHIVE_PRICE.scale})"
    units = F.abs(typed) * 10 ** ARCHIVE_PRICE.scale
    clear = (F.abs(typed) < 100_000) & (F.abs(units - F.floor(units) - 0.5) > 0.001)
    return F.when(clear, typed.cast(to)).when(typed.isNotNull(), _number(written, to))


def whole_value(typed: Column, written: Column) -> Column:
    """A JSON number without a fraction (``1200.0`` is 1200) as a bigint; NULL if it does not fit."""
    exact = _number(written, "decimal(38,18)")
    return F.coalesce(typed, F.when(exact == F.floor(exact), exact.try_cast("long")))


def beyond_long(typed: Column, written: Column) -> Column:
    """Whether a JSON number is too large for a bigint."""
    return typed.isNull() & F.coalesce(F.abs(_number(written, "double")) >= float(1 << 63), F.lit(False))


def time_value(typed: Column, written: Column) -> Column:
    """A JSON string holding an ISO-8601 date (midnight UTC) or a date-time with an offset."""
    with_seconds = F.regexp_replace(typed, "T([0-9]{2}:[0-9]{2})(?=[Z+-])", "T$1:00")
    return F.when(typed.rlike(_ISO_TIME), F.coalesce(typed.try_cast("timestamp"), with_seconds.try_cast("timestamp")))


def to_json_text(*cols: Column) -> Column:
    """JSON object text of the given named columns; NULL fields are written as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
