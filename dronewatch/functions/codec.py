"""Decoding and encoding of topic messages with Spark's JSON expressions.

Decoding parses each message exactly once with from_json. Numeric fields
are typed in the parse schema, so Spark's parser itself rejects a quoted
number, a fraction, a value beyond 32 bits, NaN or single quotes; those
rows get the corrupt-record column. Text fields are parsed as VARIANT so
that the JSON token type stays visible: a number, boolean or object where
text belongs is also malformed.

Validity of a message, with the reason of the first rule that fails:

* malformed: not one JSON object (text after its closing brace is ignored),
  single quotes, NaN, or a present non-null field of the wrong JSON type;
* missing_field: empty or null message, or a field absent or null;
* bad_timestamp: the time is not ``YYYY-MM-DDTHH:MM[:SS[.f{1,9}]]`` or is
  no real date-time. Digits past the sixth are cut off.

Optional fields have no part in this: one that is absent or of another JSON
type is null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dronewatch.schemas import BAD_TIMESTAMP, MALFORMED, MISSING_FIELD

_CORRUPT = "_corrupt_record"
LOCAL_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"

# Parser options: strict JSON. Spark's defaults accept single quotes and NaN.
JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Writer options: microsecond times, non-ASCII kept as is.
JSON_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "true",
}

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


@dataclass(frozen=True)
class Field:
    """One field of a message: its name, output type and accepted JSON tokens.

    kind is 'text' (a JSON string), 'text_or_number' (string, or a number
    kept as its digits), 'time' (a JSON string holding a local date-time),
    'int' (an integer within 32 bits), 'float' (any JSON number),
    'optional_text' or 'optional_number'.
    """

    name: str
    kind: str


REPORT_FIELDS = (
    Field("id", "text_or_number"),
    Field("created", "time"),
    Field("latitude", "float"),
    Field("longitude", "float"),
    Field("event_type", "text"),
    Field("danger_level", "int"),
    Field("survivors", "int"),
)

ALERT_FIELDS = (
    Field("timestamp", "time"),
    Field("dangerLevel", "int"),
    Field("survivors", "int"),
    Field("latitude", "float"),
    Field("longitude", "float"),
    Field("message", "text"),
)

#: Fields that newer drones add to their reports.
EXTRA_REPORT_FIELDS = (
    Field("battery", "optional_number"),
    Field("fw", "optional_text"),
    Field("note", "optional_text"),
)

_PARSE_TYPE = {
    "text": T.VariantType(), "text_or_number": T.VariantType(), "time": T.VariantType(),
    "int": T.IntegerType(), "float": T.FloatType(),
    "optional_text": T.VariantType(), "optional_number": T.VariantType(),
}
_OUT_TYPE = {
    "text": T.StringType(), "text_or_number": T.StringType(), "time": T.TimestampNTZType(),
    "int": T.IntegerType(), "float": T.FloatType(),
    "optional_text": T.StringType(), "optional_number": T.DoubleType(),
}


def _parse_schema(fields) -> T.StructType:
    return T.StructType([T.StructField(f.name, _PARSE_TYPE[f.kind]) for f in fields]
                        + [T.StructField(_CORRUPT, T.StringType())])


def output_schema(fields) -> T.StructType:
    return T.StructType([T.StructField(f.name, _OUT_TYPE[f.kind]) for f in fields])


def _wrong_type(f: Field, v: Column) -> Column:
    if f.kind in ("int", "float"):
        return F.lit(False)  # the parser already flags these as corrupt
    t = F.schema_of_variant(v)
    present = v.isNotNull() & ~F.is_variant_null(v)
    if f.kind == "text_or_number":
        ok = (t == "STRING") | t.rlike(_NUMBER_TYPE)
    else:
        ok = t == "STRING"
    return present & ~ok


def _missing(f: Field, v: Column) -> Column:
    if f.kind in ("int", "float"):
        return v.isNull()
    return v.isNull() | F.is_variant_null(v)


def _number_as_written(name: str, message: Column, parsed: Column) -> Column:
    """The digits of a number field as they stand in the message (1.50, 1e5), not as the parser prints them.

    Text found elsewhere in the message under the same name counts only if it is the same number.
    """
    written = F.regexp_extract(message, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(written.try_cast("double") == parsed.try_cast("double"), written).otherwise(parsed)


def _typed(f: Field, v: Column, message: Column) -> Column:
    if f.kind == "optional_text":
        return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
    if f.kind == "optional_number":
        return F.when(F.schema_of_variant(v).rlike(_NUMBER_TYPE), F.try_variant_get(v, "$", "double"))
    if f.kind == "time":
        text = F.try_variant_get(v, "$", "string")
        return F.when(text.rlike(LOCAL_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))
    text = F.try_variant_get(v, "$", "string")
    if f.kind == "text_or_number":
        is_number = F.schema_of_variant(v).rlike(_NUMBER_TYPE)
        return F.when(is_number, _number_as_written(f.name, message, text)).otherwise(text)
    if f.kind == "text":
        return text
    return v


def decode(df: DataFrame, fields, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse `value_col` once and return `keep` columns, the typed fields and `reason`.

    reason is null for a valid message. The parse sits in a single
    projection below every filter, so the optimized plan holds one
    from_json per decoder.
    """
    # inline(array(struct(..))) puts the parse behind a Generate node, which
    # filters are not pushed through; otherwise each later predicate on a
    # decoded field would get its own copy of from_json.
    parsed = df.select(*keep, F.col(value_col).alias("_value"), F.inline(F.array(F.struct(
        F.from_json(F.col(value_col), _parse_schema(fields), JSON_READ_OPTIONS).alias("_j")))))
    j = F.col("_j")
    cols = {f.name: j.getField(f.name) for f in fields}
    wrong = F.lit(False)
    missing = F.lit(False)
    for f in (f for f in fields if not f.kind.startswith("optional")):
        wrong = wrong | _wrong_type(f, cols[f.name])
        missing = missing | _missing(f, cols[f.name])
    typed = {f.name: _typed(f, cols[f.name], F.col("_value")) for f in fields}
    time_fields = [f.name for f in fields if f.kind == "time"]
    bad_time = F.lit(False)
    for name in time_fields:
        bad_time = bad_time | typed[name].isNull()
    reason = (F.when(j.isNull(), F.lit(MISSING_FIELD))
              .when(j.getField(_CORRUPT).isNotNull() | wrong, F.lit(MALFORMED))
              .when(missing, F.lit(MISSING_FIELD))
              .when(bad_time, F.lit(BAD_TIMESTAMP)))
    out_types = output_schema(fields)
    return parsed.select(
        *keep, F.col("_value").alias(value_col),
        *[typed[f.name].cast(out_types[f.name].dataType).alias(f.name) for f in fields],
        reason.alias("reason"),
    )


def encode_json(fields: list[str]) -> Column:
    """Compact JSON object of `fields` in the given order, times with 6 fraction digits."""
    return F.to_json(F.struct(*[F.col(c) for c in fields]), JSON_WRITE_OPTIONS)
