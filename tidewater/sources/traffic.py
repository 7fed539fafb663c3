"""Road-camera count rows: typed telemetry payloads, keyed JSON messages and their decoding.

A count row becomes a payload of ten fields: six strings copied unchanged,
``heavy_vehicle`` (true only for the text ``true`` in any case), ``volume``
and ``bin_duration`` (required 32-bit integers) and ``speed_average`` (a
decimal, an empty or missing cell meaning NULL). Rows whose required numbers are unreadable go to
a quarantine. A message is the payload as JSON, keyed by the sensor id and
placed in partition CRC-32(key) mod n, ordered by event time in its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.encoding import crc32_partition
from tidewater.functions.parsing import is_decimal, is_integer, parse_local_utc, strict_decimal, strict_int, true_flag
from tidewater.operators.ordering import ordered_position

TEXT_FIELDS = ["record_id", "atd_device_id", "read_date", "intersection_name", "direction", "movement"]
PAYLOAD_FIELDS = TEXT_FIELDS + ["heavy_vehicle", "volume", "speed_average", "bin_duration"]
READ_DATE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"
PAYLOAD_SCHEMA = ("record_id string, atd_device_id string, read_date string, intersection_name string, "
                  "direction string, movement string, heavy_vehicle boolean, volume int, "
                  "speed_average double, bin_duration int")


def _reason() -> Column:
    speed_ok = F.coalesce(F.col("speed_average") == "", F.lit(True)) | is_decimal("speed_average")
    return (F.when(~is_integer("volume"), F.lit("unreadable_volume"))
             .when(~is_integer("bin_duration"), F.lit("unreadable_bin_duration"))
             .when(~speed_ok, F.lit("unreadable_speed_average")))


def payloads(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(payload rows with ``row_no``, quarantined rows with a reason)."""
    checked = counts.withColumn("_reason", _reason())
    good = checked.where(F.col("_reason").isNull()).select(
        "row_no", *TEXT_FIELDS,
        true_flag("heavy_vehicle").alias("heavy_vehicle"),
        strict_int("volume").alias("volume"),
        F.when(F.col("speed_average") != "", strict_decimal("speed_average")).alias("speed_average"),
        strict_int("bin_duration").alias("bin_duration"))
    quarantine = checked.where(F.col("_reason").isNotNull()).select("row_no", F.col("_reason").alias("reason"))
    return good, quarantine


def read_instant(c="read_date") -> Column:
    """Zoneless ``read_date`` text as a UTC instant (NULL when unreadable)."""
    return parse_local_utc(c, READ_DATE_PATTERN)


def event_order() -> list[Column]:
    """Event-time order of count rows: read_date as text, then file position."""
    return [F.col("read_date").asc_nulls_last(), F.col("row_no").asc()]


def messages(payload: DataFrame, n_partitions: int = 3) -> DataFrame:
    """Keyed JSON messages with their topic partition and 0-based position in it."""
    value = F.to_json(F.struct(*PAYLOAD_FIELDS), {"ignoreNullFields": "false"})
    keyed = payload.select("row_no", "read_date", F.col("atd_device_id").alias("msg_key"),
                           value.alias("msg_value"))
    keyed = keyed.withColumn("msg_partition", crc32_partition("msg_key", n_partitions))
    placed = ordered_position(keyed, event_order(), group=["msg_partition"], start=0)
    return placed.select("row_no", "msg_key", "msg_value", "msg_partition", "position")


#: Declared fields of a message: the JSON kinds they may have and the type they are read as.
MESSAGE_FIELDS = {
    "record_id": ("STRING", "string"), "atd_device_id": ("STRING", "string"), "read_date": ("STRING", "string"),
    "intersection_name": ("STRING", "string"), "direction": ("STRING", "string"), "movement": ("STRING", "string"),
    "heavy_vehicle": ("BOOLEAN", "boolean"), "volume": ("BIGINT", "bigint"),
    "speed_average": (r"BIGINT|DECIMAL\S+|DOUBLE", "double"), "bin_duration": ("BIGINT", "bigint")}
#: The schema text of a message cut down to its declared fields, if they have the right kinds.
_KINDS = "^OBJECT<" + ", ".join(f"{name}: ({kinds}|VOID)" for name, (kinds, _) in sorted(MESSAGE_FIELDS.items())) + ">$"


def _once(name: str, value: Column) -> Column:
    """A column that later steps read instead of computing it again; Spark doesn't copy what lies behind an explode."""
    return F.explode(F.array(value)).alias(name)


def message_instant(text: Column) -> Column:
    """ISO-8601 text without a zone, seconds and their fraction optional, as a UTC instant."""
    whole = F.when(text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d$"), F.concat(text, F.lit(":00"))).when(
        text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d([.]\d+)?$"), text)
    return F.concat(whole, F.lit("Z")).try_cast("timestamp")


def _as_int(number: Column) -> Column:
    return number.try_cast("int")


def decode(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The messages ``(msg_partition, msg_offset, msg_key, msg_value)`` with their declared fields.

    A message decodes if it is one valid JSON object, its declared fields have
    their declared JSON types and no key stands in it twice. Missing and null
    fields give NULL; other fields are ignored. ``decodes`` tells messages apart,
    and ``msg_value`` stays for those that don't decode.
    """
    carry = carry or [c for c in ("msg_partition", "msg_offset", "msg_key") if c in raw.columns]
    # The parser stops at the bracket that closes the first one. The hash stands last only if that is our own.
    end = F.sha2("msg_value", 256)
    whole = F.concat(F.lit("["), "msg_value", F.lit(',"'), end, F.lit('"]'))
    parsed = raw.select(*carry, "msg_value", _once("_all", F.try_parse_json(whole)))
    alone = (F.try_variant_get("_all", "$[1]", "string") == end) & F.try_variant_get("_all", "$[2]", "variant").isNull()
    as_struct = lambda types: F.try_variant_get("_all", "$[0]", f"struct<{', '.join(types)}>")
    declared = F.to_variant_object(as_struct(f"{name}: variant" for name in MESSAGE_FIELDS))
    parsed = parsed.select(*carry, "msg_value", _once("_read", F.struct(
        alone.alias("alone"), F.schema_of_variant(declared).alias("kinds"),
        as_struct(f"{name}: {type_}" for name, (_, type_) in MESSAGE_FIELDS.items()).alias("values"))))
    value = {name: F.col(f"_read.values.{name}") for name in MESSAGE_FIELDS}
    fits = F.col("_read.alone") & F.col("_read.kinds").rlike(_KINDS)
    for name, read in [("read_date", message_instant), ("volume", _as_int), ("bin_duration", _as_int)]:
        parsed = parsed.withColumn(f"_{name}", read(value[name]))
        fits &= value[name].isNull() | F.col(f"_{name}").isNotNull()
        value[name] = F.col(f"_{name}")
    typed = F.struct(*(v.alias(n) for n, v in value.items()))
    parsed = parsed.select(*carry, "msg_value", _once("_typed", F.when(fits, typed)))
    return parsed.select(*carry, "_typed.*", F.col("_typed").isNotNull().alias("decodes"),
                         F.when(F.col("_typed").isNull(), F.col("msg_value")).alias("msg_value"))


def decoded(messages: DataFrame) -> DataFrame:
    """The rows of ``decode`` whose message decodes."""
    return messages.where("decodes").drop("decodes", "msg_value")


def quarantined(messages: DataFrame) -> DataFrame:
    """The messages of ``decode`` that don't decode, with where they stand in the topic."""
    return messages.where("not decodes").drop(*MESSAGE_FIELDS, "decodes")
