"""JSON message decoding and encoding with strict field types.

Decoding parses each value once into a VARIANT, which keeps the JSON token
type of every field.  A field is taken only when its token has the declared
kind: an integer field needs a JSON integer that fits the column type, a
floating field any JSON number, a text field a JSON string.  Anything else
(absent, JSON null, a string where a number belongs, ...) is null.  A value
that is not exactly one JSON object gives nulls in every field.  All of this
runs as native expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Variant type names of JSON integer tokens and of JSON numbers in general.
_INTEGER_TOKENS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_PREFIXES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "DOUBLE", "FLOAT"]
# A value holding one JSON object, allowing JSON white space around it.
_ONE_OBJECT = r"(?s)^[ \t\n\r]*\{.*\}[ \t\n\r]*$"


def _field(parsed_name: str, field: T.StructField) -> Column:
    path = f"$[\"{field.name}\"]"
    kind = F.expr(f"schema_of_variant(variant_get({parsed_name}, '{path}'))")
    value = F.expr(f"try_variant_get({parsed_name}, '{path}', '{field.dataType.simpleString()}')")
    dt = field.dataType
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        ok = kind.isin(_INTEGER_TOKENS)
    elif isinstance(dt, (T.DoubleType, T.FloatType, T.DecimalType)):
        ok = F.lit(False)
        for p in _NUMBER_PREFIXES:
            ok = ok | kind.startswith(p)
    elif isinstance(dt, T.StringType):
        ok = kind == F.lit("STRING")
    elif isinstance(dt, T.BooleanType):
        ok = kind == F.lit("BOOLEAN")
    else:
        raise TypeError(f"unsupported message field type {dt}")
    return F.when(ok, value).alias(field.name)


def decode_json(df: DataFrame, schema: T.StructType, column: str = "value",
                keep: list[str] | None = None) -> DataFrame:
    """Turn a binary or text JSON column into typed columns of ``schema``.

    ``keep`` lists input columns carried in front of the decoded fields.
    """
    keep = list(keep or [])
    text = F.col(column).cast("string")
    parsed = "__parsed__"
    # The parser stops after the first value, so text behind an object shows only when
    # the object stands inside another value.  No text can close both of these early.
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    one = F.when(text.rlike(_ONE_OBJECT) & in_array.isNotNull(), F.variant_get(in_object, "$.v", "variant"))
    staged = df.select(*keep, one.alias(parsed))
    staged = staged.select(*keep, parsed, F.expr(f"schema_of_variant({parsed})")
                           .startswith("OBJECT").alias("__object__"))
    # The fields come out of a generator: a later filter on them stays above
    # it, so the optimizer cannot copy the parsing into the filter.
    fields = F.struct(*[F.when(F.col("__object__"), _field(parsed, f)).alias(f.name)
                        for f in schema.fields])
    return staged.select(*keep, F.inline(F.array(fields)))


def encode_json(df: DataFrame, columns: list[str] | None = None,
                key: str | None = None) -> DataFrame:
    """Rows as messages: ``value`` is a JSON object of ``columns`` with null
    fields omitted; ``key`` (optional) is that column as text.

    Non-finite floating values are written as the bare tokens NaN, Infinity
    and -Infinity, which JSON readers that accept them parse back as numbers.
    """
    names = columns or df.columns
    value = F.to_json(F.struct(*[F.col(c) for c in names]))
    for f in df.select(*names).schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            value = F.regexp_replace(value, f'"{f.name}":"(NaN|Infinity|-Infinity)"',
                                     f'"{f.name}":$1')
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), value.alias("value"))
