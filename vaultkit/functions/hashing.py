"""Change-detection hashes and stable row ids.

hash_diff is the lower-case hex MD5 of the attributes rendered as text, in
ascending order of attribute name, joined by '|'. Rendering: NULL is None; text
as is, with a backslash before each backslash and each '|', and the exact text
None written \\None (so it differs from NULL); dates YYYY-MM-DD; decimals with
exactly their scale; integers in plain digits; booleans True or False.
"""

from __future__ import annotations

from pyspark.sql import Column as SCol
from pyspark.sql import functions as F
from pyspark.sql import types as T


def render(c: SCol, dtype: T.DataType) -> SCol:
    """One attribute as hash text."""
    if isinstance(dtype, T.StringType):
        escaped = F.regexp_replace(c, r"([\\|])", r"\\$1")
        text = F.when(c == "None", F.lit("\\None")).otherwise(escaped)
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("True")).otherwise(F.lit("False"))
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit("None")).otherwise(text)


def hash_diff(schema: T.StructType, attributes) -> SCol:
    """MD5 over the named attributes of a DataFrame with the given schema."""
    types = {f.name: f.dataType for f in schema.fields}
    parts = [render(F.col(a), types[a]) for a in sorted(attributes)]
    return F.md5(F.concat_ws("|", *parts))


def stable_id(*cols: SCol) -> SCol:
    """A text id derived from the row's key, so a retried write gives the same id."""
    return F.md5(F.concat_ws("\u0001", *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]))
