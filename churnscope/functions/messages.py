"""Column expressions that decode and validate message payloads.

A payload is UTF-8 JSON. It is read once with ``from_json`` against the known
field names typed as Variant: a streaming parse that skips unknown fields
however large they are, and keeps each known field's exact JSON kind
('STRING', 'BIGINT', 'DOUBLE', 'DECIMAL(p,s)', 'BOOLEAN', 'VOID' for JSON
null, objects, arrays; null when absent). The kind tells the JSON string
"128" from the number 128 and 128 from 128.0; a value is read from its
Variant only when its kind is the declared one. The corrupt-record column
marks payloads that are not one JSON object.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F, types as T

from churnscope import schema as S

UNPARSABLE = "unparsable"
INVALID = "invalid"
CORRUPT = "_corrupt_record"
KIND_FIELDS = S.ATTRIBUTES + ["features", S.LABEL_INDEX, "customer_id"]
# An array whose elements are all numbers (or null), as schema_of_variant names it.
NUMBER_ARRAY = r"^ARRAY<(BIGINT|DOUBLE|VOID|DECIMAL\([0-9]+,[0-9]+\))>$"
_TYPES = {**{n: "string" for n in S.TEXT_ATTRIBUTES}, **{n: "bigint" for n in S.LONG_ATTRIBUTES},
          **{n: "double" for n in S.DOUBLE_ATTRIBUTES}, "features": "array<double>",
          S.LABEL_INDEX: "double", "customer_id": "bigint"}
# The payload as the only element of an array, then its checksum: what follows the payload is read too.
KIND_SCHEMA = T.StructType([
    T.StructField("payload", T.ArrayType(T.StructType([T.StructField(n, T.VariantType()) for n in KIND_FIELDS]))),
    T.StructField("checksum", T.LongType()), T.StructField(CORRUPT, T.StringType())])


def payload_text(value: Column) -> Column:
    return value.cast("string")


def kind_probe(text: Column) -> Column:
    """Each known field as a Variant, the checksum and the corrupt-record marker.

    A parser stops at the end of the first object. Wrapped like this, the
    payload is followed by its checksum, which is only found if nothing else
    stands between.
    """
    wrapped = F.concat(F.lit('{"payload":['), text, F.lit('],"checksum":'), F.xxhash64(text).cast("string"), F.lit("}"))
    return F.from_json(wrapped, KIND_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"})


def _numeric(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


PARTS = ["__text", "__parsed", "__probe", "__kinds", "__object"]


def with_payload_parts(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed payload (``__probe``: known fields as Variants), the JSON kind of every field
    (``__kinds``) and whether the payload is one JSON object (``__object``).

    Each parse runs once per row in its own projection; the later projections
    reuse the parsed columns rather than re-parsing, which keeps every
    generated function small enough for whole-stage code generation.

    ``__object`` also tests the partition id (always >= 0), which makes its
    projection non-deterministic. The optimizer does not push filters through
    such a projection, so a filter on the outcome (valid or rejected) stays
    above the parse and reads the parsed columns; otherwise it would be pushed
    to the scan with the whole parse inlined, and every payload would be
    parsed twice. Column pruning keeps it, since every outcome reads it.
    """
    staged = df.withColumn("__text", payload_text(F.col(value)))
    staged = staged.withColumn("__parsed", kind_probe(F.col("__text")))
    staged = staged.withColumn("__probe", F.get(F.col("__parsed.payload"), F.lit(0)))
    kinds = F.struct(*[F.schema_of_variant(F.col("__probe")[n]).alias(n) for n in KIND_FIELDS])
    is_object = (F.col(value).isNotNull() & (F.length(F.col(value)) > 0) & F.is_valid_utf8(F.col("__text"))
                 & F.col("__probe").isNotNull() & (F.size("__parsed.payload") == 1)
                 & (F.col("__parsed.checksum") == F.xxhash64("__text")) & F.col("__parsed")[CORRUPT].isNull())
    barrier = F.spark_partition_id() >= F.lit(0)
    return staged.select("*", kinds.alias("__kinds"),
                         (F.coalesce(is_object, F.lit(False)) & barrier).alias("__object"))


def _kind(name: str) -> Column:
    return F.col("__kinds")[name]


def _value(name: str) -> Column:
    """The field's value in its declared type; callers read it only when its kind fits."""
    return F.try_variant_get(F.col("__probe")[name], "$", _TYPES[name])


def decoded_columns() -> list[Column]:
    """The 19 attributes, features, label_index and customer_id, typed, from the payload parts.

    A field keeps its value only when it has the declared JSON type; a payload
    that is not a JSON object gives nulls everywhere.
    """
    ok = F.col("__object")
    out = []
    for name, _ in S.ATTRIBUTE_TYPES:
        if name in S.TEXT_ATTRIBUTES:
            v = F.when(_kind(name) == F.lit("STRING"), _value(name))
        elif name in S.LONG_ATTRIBUTES:
            v = F.when(_kind(name) == F.lit("BIGINT"), _value(name))
        else:
            v = F.when(_numeric(_kind(name)), _value(name))
        out.append(F.when(ok, v).alias(name))
    numbers = _kind("features").rlike(NUMBER_ARRAY) & ~F.exists(_value("features"), F.isnull)
    out.append(F.when(ok & numbers, _value("features")).alias("features"))
    out.append(F.when(ok & _numeric(_kind(S.LABEL_INDEX)), _value(S.LABEL_INDEX)).alias(S.LABEL_INDEX))
    out.append(F.when(ok & (_kind("customer_id") == F.lit("BIGINT")), _value("customer_id")).alias("customer_id"))
    return out


def field_checks() -> dict[str, Column]:
    """For each field with a rule, whether a payload's parts keep it (null counts as no).

    A text attribute must be a JSON string and an integer attribute a JSON
    integer ("128" and 128.0 are not); minutes, charges and service calls must
    be finite JSON numbers; label_index may be missing, null, 0 or 1, and
    customer_id missing, null or an integer.
    """
    checks = {}
    for name, _ in S.ATTRIBUTE_TYPES:
        kind = _kind(name)
        if name in S.TEXT_ATTRIBUTES:
            checks[name] = (kind == F.lit("STRING")) & _value(name).isNotNull()
        elif name in S.LONG_ATTRIBUTES:
            checks[name] = (kind == F.lit("BIGINT")) & _value(name).isNotNull()
        else:
            checks[name] = _numeric(kind) & _finite(_value(name))
    label_kind = _kind(S.LABEL_INDEX)
    checks[S.LABEL_INDEX] = (label_kind.isNull() | (label_kind == F.lit("VOID"))
                             | (_numeric(label_kind) & _value(S.LABEL_INDEX).isin(0.0, 1.0)))
    id_kind = _kind("customer_id")
    checks["customer_id"] = (id_kind.isNull() | (id_kind == F.lit("VOID"))
                             | ((id_kind == F.lit("BIGINT")) & _value("customer_id").isNotNull()))
    return checks


def reason_column() -> Column:
    """'unparsable', 'invalid', or null for a message that can be scored, from the payload parts.

    Invalid: a field breaks its rule. Unknown fields and features are ignored.
    """
    valid = reduce(lambda a, b: a & b, field_checks().values())
    return (F.when(~F.col("__object"), F.lit(UNPARSABLE))
            .when(~F.coalesce(valid, F.lit(False)), F.lit(INVALID)))


def with_fields_at_fault(df: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """``keep`` columns and ``field``, a row for each field that makes a message invalid."""
    faults = F.array(*[F.when(~F.coalesce(check, F.lit(False)), F.lit(name)) for name, check in field_checks().items()])
    parts = with_payload_parts(df, value).select(*keep, "__object", faults.alias("faults")).where("__object")
    return parts.select(*keep, F.explode(F.array_compact("faults")).alias("field"))


def with_reason(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason`` (null for a message that can be scored)."""
    return with_payload_parts(df, value).withColumn("reason", reason_column()).drop(*PARTS)


def with_reason_and_fields(df: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """``keep`` columns, ``reason`` and the typed payload fields, from one parse per row."""
    return with_payload_parts(df, value).select(*keep, reason_column().alias("reason"), *decoded_columns())


def with_fields(df: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """``keep`` columns and the typed payload fields."""
    return with_payload_parts(df, value).select(*keep, *decoded_columns())


def scorable_features(features: Column) -> Column:
    """True for an array of exactly 16 finite numbers."""
    return (features.isNotNull() & (F.size(features) == F.lit(len(S.FEATURES)))
            & F.forall(features, _finite))


def encode_message(columns: list[str]) -> Column:
    """JSON text of the named columns; null fields are written, not skipped."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
