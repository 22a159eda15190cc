"""Typed parsing of extract text and of change-log field text.

Each parser returns a pair of Column expressions: the typed value and an error
code (NULL when the value is fine). Everything is built from Spark's built-in
functions, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column as SCol
from pyspark.sql import functions as F

from vaultkit.model import (BOOL, COORD, DATE, DEC, INT, SERIAL, TEXT, TS, UUID, Column,
                            SPARK_TYPES)

# Accepted spellings of booleans, in any letter case.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

INTEGER_RE = r"^[+-]?[0-9]+$"
DECIMAL_2_RE = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
DECIMAL_8_RE = r"^[+-]?[0-9]+(\.[0-9]{1,8})?$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
UUID_RE = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BASE64_RE = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"

BAD_TYPE, TOO_LONG, NULL_REQUIRED = "bad_type", "too_long", "null_required"



def epoch_ntz() -> SCol:
    """1970-01-01 00:00:00 as a zone-free timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def blank_to_null(c: SCol) -> SCol:
    """Empty text means NULL; nothing is trimmed."""
    return F.when(c != "", c)


def try_date(c: SCol) -> SCol:
    """A strict calendar date from YYYY-MM-DD text, NULL when it is not one."""
    return F.when(c.rlike(DATE_RE), F.call_function("try_to_date", c, F.lit("yyyy-MM-dd")))


def parse_bool(c: SCol) -> SCol:
    low = F.lower(c)
    return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))


def parse_extract_value(raw: SCol, col: Column) -> tuple[SCol, SCol]:
    """(typed value, error) for one extract field under the extract rules.

    UUIDs are lower-cased; text is kept as written and checked against its width.
    The error is 'bad_type' or 'too_long'; NULL checks are the caller's.
    """
    v = blank_to_null(raw)
    kind = col.kind
    if kind in (SERIAL, INT):
        typed = F.when(v.rlike(INTEGER_RE), v.try_cast(SPARK_TYPES[kind]))
    elif kind == DEC:
        typed = F.when(v.rlike(DECIMAL_2_RE), v.try_cast(SPARK_TYPES[kind]))
    elif kind == COORD:
        typed = F.when(v.rlike(DECIMAL_8_RE), v.try_cast(SPARK_TYPES[kind]))
    elif kind == DATE:
        typed = try_date(v)
    elif kind == TS:
        typed = F.when(v.rlike(TIMESTAMP_RE), v.try_cast("timestamp_ntz"))
    elif kind == BOOL:
        typed = parse_bool(v)
    elif kind == UUID:
        typed = F.when(v.rlike(UUID_RE), F.lower(v))
    else:
        typed = v
    if kind == TEXT:
        err = F.when(F.length(v) > col.width, F.lit(TOO_LONG)) if col.width else F.lit(None)
    else:
        err = F.when(v.isNotNull() & typed.isNull(), F.lit(BAD_TYPE))
    return typed, err.cast("string")


def _wire_decimal(raw: SCol, kind: str) -> SCol:
    """A decimal sent as {"scale": s, "value": base64 two's-complement}, a number or numeric text."""
    target = SPARK_TYPES[kind]
    scale = F.get_json_object(raw, "$.scale")
    b64 = F.get_json_object(raw, "$.value")
    raw_bytes = F.unbase64(b64)
    hexed = F.hex(raw_bytes)
    sign_fill = F.when(F.substring(hexed, 1, 1) >= F.lit("8"), F.lit("F")).otherwise(F.lit("0"))
    # Sixteen bytes hold every decimal(38): the upper eight signed, the lower eight unsigned.
    padded = F.lpad(hexed, 32, sign_fill)
    upper = F.conv(F.substring(padded, 1, 16), 16, -10).try_cast("decimal(38,0)")
    lower = F.conv(F.substring(padded, 17, 16), 16, 10).try_cast("decimal(38,0)")
    wide = F.when(F.octet_length(raw_bytes) <= 16,
                  F.try_add(F.try_multiply(upper, F.lit(Decimal(1 << 64))), lower).cast("string"))
    # Most values have six bytes at most and need none of that. Their sign is the first bit, which
    # base64 letters from "g" on, digits, "+" and "/" have set.
    fill = F.when(b64.rlike("^[g-z0-9+/]"), F.lit("F")).otherwise(F.lit("0"))
    unscaled = F.when(F.length(b64) <= 8, F.conv(F.lpad(hexed, 16, fill), 16, -10)).otherwise(wide)
    from_object = F.when(
        scale.rlike(INTEGER_RE) & b64.rlike(BASE64_RE) & (F.length(b64) > 0),
        F.concat(unscaled, F.lit("E"), (-scale.cast("int")).cast("string"))
        .try_cast("decimal(38,12)").try_cast(target))
    from_number = F.when(raw.rlike(NUMBER_RE), raw.try_cast("decimal(38,12)").try_cast(target))
    return F.when(raw.startswith("{"), from_object).otherwise(from_number)


def parse_wire_value(raw: SCol, col: Column) -> tuple[SCol, SCol]:
    """(typed value, error) for one change-log field, given as JSON text.

    Dates are day numbers or YYYY-MM-DD text, timestamps epoch microseconds (or
    timestamp text), decimals {scale, value} objects, numbers or numeric text.
    Text is kept exactly. The error is 'bad_value' when a present value does not decode.
    """
    kind = col.kind
    if kind in (SERIAL, INT):
        typed = F.when(raw.rlike(INTEGER_RE), raw.try_cast(SPARK_TYPES[kind]))
    elif kind in (DEC, COORD):
        typed = _wire_decimal(raw, kind)
    elif kind == DATE:
        typed = F.when(raw.rlike(INTEGER_RE),
                       F.date_from_unix_date(raw.try_cast("int"))).otherwise(try_date(raw))
    elif kind == TS:
        typed = F.when(raw.rlike(INTEGER_RE),
                       F.timestamp_add("MICROSECOND", raw.try_cast("bigint"), epoch_ntz())
                       ).otherwise(F.when(raw.rlike(TIMESTAMP_RE), raw.try_cast("timestamp_ntz")))
    elif kind == BOOL:
        typed = parse_bool(raw)
    else:
        return raw, F.lit(None).cast("string")
    err = F.when(raw.isNotNull() & typed.isNull(), F.lit("bad_value"))
    return typed, err
