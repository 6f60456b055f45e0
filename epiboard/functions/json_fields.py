"""Column expressions for the loosely typed JSON the producers write.

Decoding reads every wire field as text (``from_json`` renders a bare JSON
number as its digits), so one anchored pattern separates acceptable counts from
junk without a second parse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

INTEGER_TEXT = r"^-?[0-9]+\z"
WHOLE_DECIMAL_TEXT = r"^-?[0-9]+\.0+\z"
SCIENTIFIC_TEXT = r"^-?[0-9]+\.[0-9]+E-?[0-9]+\z"
BLANK_TEXT = r"^\s*\z"
# Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add ``name``: the parse result, computed exactly once per row.

    Filters on fields of a parsed column are pushed below the projection that
    computes it, and pushing substitutes the whole ``from_json`` call into
    every reference, so a row would be parsed once per field the filter
    reads. Producing the value from a one-element ``inline`` keeps it an
    attribute of a generator, which filters are not pushed through.
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))


def count_ok(text: Column) -> Column:
    """True when a count field is absent, null, or integer text that fits 64 bits."""
    return text.isNull() | (text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull())


def count_value(text: Column) -> Column:
    """The 64-bit value of an accepted count; absent or null counts are 0."""
    return F.coalesce(text.try_cast("bigint"), F.lit(0).cast("bigint"))


# A field that no message has: it carries the mark that closes a wrapped text.
_END = "_end"


def _closed(text: Column, element: str, closing: str, end_of: Callable[[Column], Column],
            result: Callable[[Column], Column]) -> Column:
    """``result`` of the value if ``text`` is one whole JSON value, else null.

    The parser ignores what follows a complete value. So the value becomes the first element
    of an array, and the text's own hash, which the text cannot hold, the second: any rest
    of the text shows as an error, in the array's size or in place of the hash. The
    one-element ``transform`` parses once, however often the result is looked at.
    """
    mark = F.xxhash64(text).cast("string")
    before, after = closing.split("?")
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("," + before), mark, F.lit(after + "]")),
                          f"array<{element}>", STRICT)
    return F.get(F.transform(F.array(wrapped), lambda array: F.when(
        (F.size(array) == 2) & (end_of(F.get(array, F.lit(1))) == mark), result(array))), F.lit(0))


def strict_object(text: Column, fields: str) -> Column:
    """The given fields of a text that is one whole JSON object, else null."""
    return _closed(text, f"struct<{fields},{_END}:string>", f'{{"{_END}":"?"}}',
                   lambda last: last[_END], lambda array: array[0])


def strict_objects(text: Column, fields: str) -> Column:
    """The given fields of each object of a text that is one whole JSON array, else null.

    Elements that are no objects are null.
    """
    return _closed(text, f"array<struct<{fields},{_END}:string>>", f'[{{"{_END}":"?"}}]',
                   lambda last: F.get(last, F.lit(0))[_END], lambda array: array[0])


def is_json(text: Column) -> Column:
    """True for a text that is one whole JSON value of any kind, else null."""
    return _closed(text, "string", '"?"', lambda last: last, lambda array: F.lit(True))


def fields_of(schema: StructType) -> str:
    """A schema's fields as the functions above take them."""
    return schema.simpleString()[len("struct<"):-1]


def written_out(value: Column, field: str, text: Column) -> Column:
    """``text``, a field read from the object ``value``, with a bare number in plain digits.

    The parser gives large and small decimals as ``1.0E7``. Only rows whose text looks like that are
    parsed again: as a double, which quoted text isn't, and as an exact decimal. Numbers that a
    64-bit integer part and 19 more digits can't hold stay as they are.
    """
    bare = F.from_json(value, f"`{field}` double", STRICT)[field].isNotNull()
    exact = F.from_json(value, f"`{field}` decimal(38,19)", STRICT)[field]
    digits = F.regexp_replace(exact.cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(text.contains("E") & text.rlike(SCIENTIFIC_TEXT) & bare,
                  F.coalesce(digits, text)).otherwise(text)


def json_root_reason(value: Column, parsed: Column) -> Column:
    """Reason a message fails before its fields are looked at, else null.

    ``parsed`` is the message as an object from :func:`strict_object`. Only values
    for which it is null are parsed again, to tell other JSON from none.
    """
    return (F.when(value.isNull(), F.lit("null"))
            .when(value.rlike(BLANK_TEXT), F.lit("empty"))
            .when(parsed.isNull(), F.when(is_json(value), F.lit("not_object"))
                  .otherwise(F.lit("malformed"))))


def all_present(array: Column) -> Column:
    """True for an array without a null element: each one had the type asked for."""
    return F.coalesce(F.forall(array, lambda element: element.isNotNull()), F.lit(False))
