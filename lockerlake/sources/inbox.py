"""JSON lines from the inbox: parsing with a fixed nullable schema, and validation.

The fields of interest are parsed into Spark's ``VARIANT`` type, which keeps each
value's JSON type, so the checks below tell a string from a number or a boolean
from a quoted boolean without a Python UDF. A line is a valid
record when it is one JSON object, by the letter of the JSON standard, whose
fields of interest are each absent, ``null`` or of the expected JSON type, and
whose timestamp, when given, is an ISO-8601 date-time with a zone (``Z`` or
``+hh:mm``/``-hh:mm``), with or without seconds. Other keys are
ignored, also when they are repeated. Blank lines are skipped; every other line
is either a record or invalid. Where a field of interest comes twice, the last
value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: ISO-8601 date-time with optional seconds and fraction and a mandatory zone.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})$"

_JSON_TYPE = {T.StringType(): "STRING", T.BooleanType(): "BOOLEAN"}


class RecordSpec:
    """The fields of one feed's JSON records: name → Spark type (string, boolean or timestamp)."""

    def __init__(self, feed: str, fields: dict[str, T.DataType], timestamp: str):
        self.feed = feed
        self.fields = fields
        self.timestamp = timestamp

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t) for n, t in self.fields.items()])


DELIVERY_RECORD = RecordSpec(
    "deliveries",
    {"user_id": T.StringType(), "parcel_locker_id": T.StringType(), "delivery_timestamp": T.TimestampType()},
    "delivery_timestamp",
)
CONSENT_RECORD = RecordSpec(
    "consents",
    {"user_id": T.StringType(), "marketing_consent": T.BooleanType(), "consent_timestamp": T.TimestampType()},
    "consent_timestamp",
)


#: Key of an object put after each line. Spark stops reading at the end of the
#: first value, so the line is whole only if exactly this object comes next.
_END = "_end_of_line"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _value(v: Column, kind: T.DataType) -> tuple[Column, Column]:
    """(value, is acceptable) for one field's variant, which is NULL when the field is absent."""
    # STRING, BOOLEAN, VOID for null, ...
    jtype = F.schema_of_variant(v)
    absent_or_null = jtype.isNull() | (jtype == "VOID")
    if isinstance(kind, T.TimestampType):
        text = F.try_variant_get(v, "$", "string")
        # Spark's cast wants the seconds.
        full = F.regexp_replace(text, r"(T\d{2}:\d{2})(?=[Z+-])", "$1:00")
        instant = F.when(text.rlike(ISO_INSTANT), full.try_cast("timestamp"))
        ok = absent_or_null | ((jtype == "STRING") & instant.isNotNull())
        return F.when(jtype == "STRING", instant), ok
    value = F.try_variant_get(v, "$", kind.simpleString())
    ok = absent_or_null | (jtype == _JSON_TYPE[kind])
    return F.when(jtype == _JSON_TYPE[kind], value), ok


def parse_lines(lines: DataFrame, spec: RecordSpec, line: str = "line") -> DataFrame:
    """Every non-blank line with its parsed fields and an ``is_valid`` flag.

    Keeps the input's other columns. Parsed fields are NULL on invalid lines.
    """
    nonblank = lines.filter(F.col(line).rlike(r"\S"))
    fields = ", ".join(f"{name}: variant" for name in [*spec.fields, _END])
    closed = F.concat(F.lit("["), F.col(line), F.lit(f', {{"{_END}": true}}]'))
    parsed = nonblank.withColumn("_items", F.from_json(closed, f"array<struct<{fields}>>", _STRICT))
    parsed = parsed.withColumn("_v", F.get("_items", F.lit(0)))
    values, checks = {}, [(F.size("_items") == 2) & F.col("_v").isNotNull() & F.get("_items", F.lit(1))[_END].isNotNull()]
    for name, kind in spec.fields.items():
        value, ok = _value(F.col("_v")[name], kind)
        values[name] = value
        checks.append(F.coalesce(ok, F.lit(False)))
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    out = parsed.withColumn("is_valid", valid)
    out = out.withColumns({n: F.when(F.col("is_valid"), v).cast(spec.fields[n]) for n, v in values.items()})
    return out.drop("_v", "_items")


def valid_records(lines: DataFrame, spec: RecordSpec, keep: list[str] | None = None) -> DataFrame:
    """Valid lines as records: ``keep`` columns of the line, then the record's fields."""
    keep = keep or []
    return parse_lines(lines, spec).filter("is_valid").select(*keep, *spec.fields.keys())


def invalid_lines(lines: DataFrame, spec: RecordSpec, keep: list[str] | None = None) -> DataFrame:
    """Non-blank lines that are not valid records: ``feed``, ``keep`` columns and the raw line."""
    keep = keep or []
    return parse_lines(lines, spec).filter(~F.col("is_valid")).select(F.lit(spec.feed).alias("feed"), *keep, "line")
