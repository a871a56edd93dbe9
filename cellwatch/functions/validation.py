"""Ordered validation of metric messages as Spark column expressions.

A message passes six stages and the first failing stage decides its class
and reason:

1. the bytes are strict UTF-8 JSON (a bare ``NaN`` is not JSON) holding an
   object;
2. all 13 wire fields are present and not null;
3. every field has its type: ``active_users`` an integer (a JSON integer, an
   integral number or an integer string within int range), the measures
   numbers or numeric strings, ``timestamp`` ISO 8601 text (naive means UTC)
   or Unix seconds as a number, and the ids and region non-empty text;
4. every value is in range (technology, status, non-negative measures,
   percentages, signal strength);
5. the event time is at most 300 s ahead of and at most 25,200 s behind the
   message's own ingest time;
6. the cell id names a known cell, compared exactly.

Everything is a built-in expression over ``try_parse_json``'s variant, so
validation runs inside whole-stage code generation with no Python on the
path.  The payload is parsed once: later steps read the parsed variant
column, which Catalyst does not inline into its many uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import MEASURE_FIELDS, WIRE_FIELDS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
MAX_FUTURE_SECONDS = 300
MAX_AGE_SECONDS = 25_200

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")
# ISO 8601 date-time, optional seconds fraction and zone; naive means UTC.
_ISO_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:[0-9]{2})?)?$"
# The rarer forms: without separators, with a decimal comma, with a zone such as +0200.
_OTHER_ISO_TS = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?"
                 r"|[0-9]{8}[Tt][0-9]{4}([0-9]{2}([.,][0-9]{1,9})?)?)([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?$")
_INT_TEXT = r"^[+-]?[0-9]+$"
_NUM_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_JSON_WS = " \t\r\n"
# Text of a field that could come from a non-string JSON value: a number,
# a boolean or nested JSON.  Only such text needs the field's JSON type.
_AMBIGUOUS_TEXT = r"^(\s*[+-]?[0-9.]|true$|false$|[\[{]|[+-]?Infinity$|NaN$)"


def _is_number_type(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def parse_stage(messages: DataFrame) -> DataFrame:
    """Stage 1: decode and parse once; adds ``_v`` (variant) and ``_parse_error``."""
    text = F.col("payload").cast("string")
    df = messages.withColumn("_utf8", F.is_valid_utf8(text))
    df = df.withColumn("_v", F.when(F.col("_utf8"), F.try_parse_json(text)))
    # A parsed document is an object exactly when its text starts with "{".
    # try_parse_json accepts trailing text after a complete value; strict
    # JSON does not.  If a brace closes before the end, the text is one value
    # only if it also parses as an array's element and as an object's member.
    trimmed = F.expr(f"trim(BOTH '{_JSON_WS}' FROM cast(payload as string))")
    df = df.withColumn("_trim", F.when(F.col("_v").isNotNull(), trimmed))
    is_object = F.col("_trim").startswith("{")
    alone = (F.try_parse_json(F.concat(F.lit("["), F.col("_trim"), F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"a":'), F.col("_trim"), F.lit("}"))).isNotNull())
    closes = F.when(F.instr("_trim", "}") == F.length("_trim"), True).otherwise(F.col("_trim").endswith("}") & alone)
    parse_error = (
        F.when(~F.col("_utf8"), F.lit("invalid json: bytes are not valid UTF-8"))
        .when(F.col("_v").isNull(), F.lit("invalid json: not a complete JSON document"))
        .when(is_object & ~closes, F.lit("invalid json: extra data after the object"))
        .when(~is_object, F.lit("payload is not an object")))
    return df.withColumn("_parse_error", parse_error) \
             .withColumn("_is_object", F.col("_parse_error").isNull()) \
             .drop("_utf8", "_trim")


def _get(f: str, type_name: str) -> Column:
    return F.try_variant_get(F.col("_v"), f"$.{f}", type_name)


def _type_of(f: str) -> Column:
    """JSON type name of field ``f`` (only evaluated on the rare ambiguous path)."""
    return F.schema_of_variant(F.expr(f"variant_get(_v, '$.{f}')"))


def iso_time(text: Column) -> Column:
    """The instant of an ISO 8601 date and time; NULL for other text.  Without a zone it is UTC."""
    spread_out = text
    for pattern, put in ((",", "."), (r"^([0-9]{4})([0-9]{2})([0-9]{2})[Tt]([0-9]{2})([0-9]{2})", "$1-$2-$3T$4:$5"),
                         ("^(.{16})([0-9]{2})", "$1:$2"), (r"(?<=[0-9])([+-][0-9]{2})([0-9]{2})$", "$1:$2")):
        spread_out = F.regexp_replace(spread_out, pattern, put)

    def cast(x: Column) -> Column:
        return F.regexp_replace(x, "^(.{16})(?=$|[Zz+-])", "$1:00").try_cast("timestamp")

    return F.when(text.rlike(_ISO_TS), cast(text)).when(text.rlike(_OTHER_ISO_TS), cast(spread_out))


def typed_stage(df: DataFrame) -> DataFrame:
    """Stages 2-3: presence, then typing of the 13 fields.

    One variant-to-struct cast yields every field's text: a JSON string gives
    its value, a number its exact decimal text, a nested value its JSON, and
    an absent field or JSON null gives NULL.  That text alone decides most
    cases; the field's JSON type is looked up only when the text is
    ambiguous (a text field that looks like a number, a boolean or nested
    JSON; a number-looking timestamp; a non-integer-looking user count), in
    a lazily evaluated branch.  Adds the typed values under their wire
    names (``timestamp`` becomes ``event_ts``) and ``_missing`` /
    ``_type_error`` / ``_type_class``.
    """
    obj = F.col("_is_object")
    struct_type = "struct<" + ",".join(f"`{f}`:string" for f in WIRE_FIELDS) + ">"
    df = df.withColumn("_raw", F.when(obj, F.try_variant_get(F.col("_v"), "$", struct_type)))
    df = df.withColumns({f"_r_{f}": F.col(f"_raw.{f}") for f in WIRE_FIELDS}).drop("_raw")
    r = {f: F.col(f"_r_{f}") for f in WIRE_FIELDS}

    def text(f: str) -> Column:
        return (F.when(r[f].rlike(_AMBIGUOUS_TEXT), F.when(_type_of(f) == "STRING", r[f]))
                 .otherwise(r[f]))

    au = r["active_users"]
    au_num = au.try_cast("double")
    users = (F.when(au.rlike(_INT_TEXT), F.regexp_replace(au, "^([+-]?)0+(?=[0-9])", "$1").try_cast("decimal(38,0)"))
              .when(au.rlike(_NUM_TEXT) & _type_of("active_users").isin(*_FLOAT_TYPES)
                    & _finite(au_num) & (au_num == F.floor(au_num)) & (F.abs(au_num) < F.lit(1e15)),
                    au_num.cast("decimal(38,0)")))
    ts = r["timestamp"]
    secs = F.when(ts.rlike(_NUM_TEXT) & _is_number_type(_type_of("timestamp")),
                  ts.try_cast("decimal(38,6)"))
    ts_num = F.when(F.abs(secs) < F.lit(2.5e11), F.timestamp_micros((secs * F.lit(1_000_000)).cast("bigint")))
    measures = {f: F.when(r[f].rlike(_NUM_TEXT), F.trim(r[f]).try_cast("double")) for f in MEASURE_FIELDS}
    values = {
        "timestamp": F.coalesce(iso_time(ts), ts_num),
        "active_users": F.when(users.between(INT_MIN, INT_MAX), users.cast("int")),
        **{f: text(f) for f in ("site_id", "cell_id", "region", "technology", "network_status")},
        **{f: F.when(_finite(m), m) for f, m in measures.items()},
    }
    df = df.withColumns({("event_ts" if f == "timestamp" else f): values[f] for f in WIRE_FIELDS})

    # Stage 2: absent or JSON null.
    missing = F.concat_ws(", ", *[F.when(r[f].isNull(), F.lit(f)) for f in WIRE_FIELDS])
    c = F.col
    errors = {
        "timestamp": F.when(c("event_ts").isNull(), F.lit("timestamp: not an ISO 8601 time or Unix seconds")),
        "active_users": F.when(c("active_users").isNull(), F.lit("active_users: not a valid integer")),
    }
    for f in ("site_id", "cell_id", "region"):
        errors[f] = F.when(c(f).isNull() | (F.length(c(f)) == 0), F.lit(f"{f}: not a non-empty string"))
    for f in ("technology", "network_status"):
        errors[f] = F.when(c(f).isNull(), F.lit(f"{f}: not a string"))
    for f in MEASURE_FIELDS:
        errors[f] = F.when(c(f).isNull(), F.lit(f"{f}: not a finite number"))
    # A type error in signal strength is classed as a range failure.
    type_class = F.when(c("signal_strength_dbm").isNull(), F.lit("range_fail")).otherwise(F.lit("schema_fail"))
    return df.withColumns({
        "_missing": F.when(obj & (missing != ""), missing),
        "_type_error": F.coalesce(*[errors[f] for f in WIRE_FIELDS]),
        "_type_class": type_class,
        "_payload_cell_id": c("cell_id"),
    })


def range_errors() -> Column:
    """Stage 4: first range violation in declared field order, else NULL."""
    c = F.col
    checks = [
        (~c("technology").isin("4G", "5G"), "technology is neither 4G nor 5G"),
        (c("active_users") < 0, "active_users must be >= 0"),
        (c("throughput_mbps") < 0, "throughput_mbps must be >= 0"),
        (c("latency_ms") < 0, "latency_ms must be >= 0"),
        (~c("packet_loss_pct").between(0, 100), "packet_loss_pct must be between 0 and 100"),
        (~c("signal_strength_dbm").between(-140, 0), "signal_strength_dbm lies outside -140 to 0"),
        (~c("cpu_usage_pct").between(0, 100), "cpu_usage_pct must be between 0 and 100"),
        (~c("memory_usage_pct").between(0, 100), "memory_usage_pct must be between 0 and 100"),
        (~c("network_status").isin("UP", "DOWN"), "network_status is neither UP nor DOWN"),
    ]
    return F.coalesce(*[F.when(cond, F.lit(msg)) for cond, msg in checks])


def time_error(now: Column, max_future_s: int = MAX_FUTURE_SECONDS,
               max_age_s: int = MAX_AGE_SECONDS) -> Column:
    """Stage 5 against ``now`` (the message's ingest time)."""
    age_us = F.unix_micros(now) - F.unix_micros(F.col("event_ts"))
    # Whole seconds of the age, rounded half to even like "%.0f".
    q = F.floor(age_us / F.lit(1_000_000)).cast("bigint")
    r = age_us - q * F.lit(1_000_000)
    secs = (F.when(r > 500_000, q + 1).when(r < 500_000, q)
             .otherwise(q + F.pmod(q, F.lit(2))))
    return (F.when(-age_us > F.lit(max_future_s * 1_000_000), F.lit("timestamp is in the future"))
             .when(age_us > F.lit(max_age_s * 1_000_000),
                   F.concat(F.lit("timestamp too old ("), secs.cast("string"), F.lit("s)"))))


def classify(df: DataFrame, now: Column, max_future_s: int = MAX_FUTURE_SECONDS,
             max_age_s: int = MAX_AGE_SECONDS) -> DataFrame:
    """Stages 1-5: ``_pre_class`` / ``_pre_reason`` of the first failing stage."""
    df = df.withColumns({"_range_error": range_errors(),
                         "_time_error": time_error(now, max_future_s, max_age_s)})
    rng, tim = F.col("_range_error"), F.col("_time_error")
    cls = (F.when(F.col("_parse_error").isNotNull(), F.lit("schema_fail"))
            .when(F.col("_missing").isNotNull(), F.lit("missing_field"))
            .when(F.col("_type_error").isNotNull(), F.col("_type_class"))
            .when(rng.isNotNull(), F.lit("range_fail"))
            .when(tim.isNotNull(), F.lit("range_fail")))
    reason = (F.when(F.col("_parse_error").isNotNull(), F.col("_parse_error"))
               .when(F.col("_missing").isNotNull(),
                     F.concat(F.lit("missing fields: "), F.col("_missing")))
               .when(F.col("_type_error").isNotNull(), F.col("_type_error"))
               .when(rng.isNotNull(), rng)
               .when(tim.isNotNull(), tim))
    return df.withColumn("_pre_class", cls).withColumn("_pre_reason", reason)
