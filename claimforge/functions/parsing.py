"""Parse the feeds' text fields into typed values with built-in expressions.

Each parser returns NULL for text it does not accept, never raising, so the
same expressions serve validation, the bronze layer and the streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted text shapes; \z is the true end of the text, where $ would also allow a last newline.
ID_TEXT = r"^[0-9]+(\.0+)?\z"
AMOUNT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
NATIONAL_ID_TEXT = r"^[0-9]{8}[A-Z]\z"
TIME_OF_DAY = r"^T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
BLANK_TEXT = r"^\s*$"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_END = "_end"


def strip_spaces(c: Column) -> Column:
    """Remove ASCII spaces (only) at both ends."""
    return F.trim(c, F.lit(" "))


def claim_id_number(c: Column) -> Column:
    """Integer value of a claim id: ASCII digits, optionally '.' and zeros.

    Spaces around it are ignored; the result is a bigint, NULL when the text
    is not such an integer or does not fit 64 bits.  The range is not checked.
    """
    t = strip_spaces(c)
    return F.when(t.rlike(ID_TEXT), F.substring_index(t, ".", 1).try_cast("bigint"))


def amount_number(c: Column) -> Column:
    """Finite value of a decimal amount with optional sign, fraction, exponent."""
    t = strip_spaces(c)
    v = F.when(t.rlike(AMOUNT_TEXT), t.try_cast("double"))
    # Infinity less itself is not 0.  As both sides need the value, Spark parses it once for the whole expression.
    return F.when(v - v == 0, v)


def accident_date_value(c: Column) -> Column:
    """Date part of ``yyyy-MM-dd`` or ``yyyy-MM-ddTHH:mm:ss[.fff]`` text.

    The date (and the time, when present) must exist in the calendar; text
    with a zone offset or any other layout gives NULL.
    """
    day = F.substring(c, 1, 10).try_cast("date")
    has_time = F.length(c) > 10
    # A wall-clock time checked by its digits, so the session time zone (and
    # its daylight-saving gaps) cannot change the verdict.
    time_ok = F.substring(c, 11, 9).rlike(TIME_OF_DAY)
    shape_ok = c.rlike(DATE_TEXT) & (F.substring(c, 1, 4) != F.lit("0000"))
    return F.when(shape_ok & (~has_time | time_ok), day)


def one_json_object(c: Column, schema: T.StructType) -> Column:
    """The JSON object that the text consists of, or NULL if it is anything else.

    Spark's reader stops after the first value and ignores the rest.  So the text is read as the first element
    of an array that ends with an object holding the text's own hash: it only comes second if the text is one
    value and nothing closes the array early.
    """
    end = F.xxhash64(c).cast("string")
    text = F.concat(F.lit("["), c, F.lit(f',{{"{JSON_END}":"'), end, F.lit('"}]'))
    listed = F.from_json(text, T.ArrayType(T.StructType([*schema.fields, T.StructField(JSON_END, T.StringType())])), STRICT_JSON)
    whole = (F.size(listed) == 2) & (F.get(listed, F.lit(1))[JSON_END] == end)
    return F.when(F.trim(c, F.lit(" \t\r\n")).startswith("{") & whole, F.get(listed, F.lit(0)))


def is_blank(c: Column) -> Column:
    """True for NULL, empty or whitespace-only text."""
    return c.isNull() | c.rlike(BLANK_TEXT)
