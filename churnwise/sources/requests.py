"""Parsing of JSON scoring requests ``{"records": [...]}`` into typed rows.

Bodies are parsed once into Spark's VARIANT type, which keeps each JSON
value's own type, so a field can be checked for being a JSON integer, number
or text before it is read. Per-record checks run as array functions inside
one projection; nothing is exploded until rows are wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RECORDS = 10_000

# Telco fields a request record may carry, with the JSON type each needs.
RECORD_FIELDS = (
    ("customerID", "text"), ("gender", "text"), ("SeniorCitizen", "int"), ("Partner", "text"),
    ("Dependents", "text"), ("tenure", "int"), ("PhoneService", "text"), ("MultipleLines", "text"),
    ("InternetService", "text"), ("OnlineSecurity", "text"), ("OnlineBackup", "text"),
    ("DeviceProtection", "text"), ("TechSupport", "text"), ("StreamingTV", "text"),
    ("StreamingMovies", "text"), ("Contract", "text"), ("PaperlessBilling", "text"),
    ("PaymentMethod", "text"), ("MonthlyCharges", "number"), ("TotalCharges", "text"),
)
# Fields the churn model needs, with their JSON types.
MODEL_FIELDS = (("Contract", "text"), ("InternetService", "text"), ("tenure", "int"), ("MonthlyCharges", "number"))

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
OUTPUT_TYPES = {"text": "string", "int": "int", "number": "double"}


def parsed(body: str | Column = "body") -> Column:
    """The body as VARIANT; null when it is not valid JSON."""
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def json_type(v: Column) -> Column:
    """Spark's type name of a VARIANT value (``OBJECT<...>``, ``BIGINT``, ``STRING``, ``VOID`` ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def member(v: Column, name: str) -> Column:
    """A member of a JSON object as VARIANT; SQL null when absent (JSON null is a VOID value)."""
    return F.try_variant_get(v, f'$["{name}"]', "variant")


def has_kind(v: Column, kind: str) -> Column:
    """Whether a VARIANT value is a JSON integer, number or text."""
    t = json_type(v)
    if kind == "int":
        ok = t.isin(*INTEGER_TYPES)
    elif kind == "number":
        ok = t.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    else:
        ok = t == "STRING"
    return F.coalesce(ok, F.lit(False))


def typed_member(v: Column, name: str, kind: str) -> Column:
    """The member read as its output type, or null when absent, JSON null or of the wrong type."""
    m = member(v, name)
    return F.when(has_kind(m, kind), F.try_variant_get(v, f'$["{name}"]', OUTPUT_TYPES[kind]))


def records(v: Column) -> Column:
    """The ``records`` member as an array of VARIANT, null when absent or not an array."""
    return F.try_variant_get(v, "$.records", "array<variant>")


def request_checks(body: str | Column = "body", required=MODEL_FIELDS) -> dict[str, Column]:
    """Columns ``_v``, ``_records``, ``reason`` and ``bad_record_index`` describing a request.

    ``reason`` is the first failing check, null for a valid request:
    malformed_json, no_records, empty_records, too_many_records,
    missing_field (an element is not an object or lacks a required field) and
    wrong_type (a required field has the wrong JSON type).
    """
    v = parsed(body)
    recs = records(v)
    n = F.size(recs)

    def lacks(e):
        absent = None
        for name, _ in required:
            cond = member(e, name).isNull()
            absent = cond if absent is None else (absent | cond)
        return ~is_object(e) | absent

    def mistyped(e):
        bad = None
        for name, kind in required:
            cond = ~has_kind(member(e, name), kind)
            bad = cond if bad is None else (bad | cond)
        return bad

    first_missing = F.array_position(F.transform(recs, lacks), True) - 1
    first_wrong = F.array_position(F.transform(recs, mistyped), True) - 1
    reason = (
        F.when(v.isNull() | ~is_object(v), F.lit("malformed_json"))
        .when(recs.isNull(), F.lit("no_records"))
        .when(n == 0, F.lit("empty_records"))
        .when(n > MAX_RECORDS, F.lit("too_many_records"))
        .when(first_missing >= 0, F.lit("missing_field"))
        .when(first_wrong >= 0, F.lit("wrong_type"))
    )
    bad_index = (
        F.when(reason == "missing_field", first_missing)
        .when(reason == "wrong_type", first_wrong)
        .cast("int")
    )
    return {"_v": v, "_records": recs, "reason": reason, "bad_record_index": bad_index}


def unpack_records(requests: DataFrame, key: str = "request_id", body: str = "body", keep=()) -> DataFrame:
    """One typed row per element of each request holding 1 to 10,000 records.

    ``record_index`` is the 0-based position. A field is null when absent,
    JSON null or of the wrong JSON type; an element that is not an object
    gives a row of null fields; unknown fields are ignored.
    """
    v = parsed(body)
    recs = records(v)
    usable = is_object(v) & recs.isNotNull() & (F.size(recs) >= 1) & (F.size(recs) <= MAX_RECORDS)
    staged = requests.select(key, *keep, F.when(usable, recs).alias("_records"))
    exploded = staged.select(key, *keep, F.posexplode("_records").alias("record_index", "_e"))
    return exploded.select(
        key, *keep, F.col("record_index").cast("int").alias("record_index"),
        *[typed_member(F.col("_e"), name, kind).alias(name) for name, kind in RECORD_FIELDS],
    )
