"""Parse raw message lines into typed records.

Three line families arrive: activity messages (comma separated, a 5-field form
ending in a province and a 7-field form ending in longitude and latitude),
sensor readings (``sensor_id car_count ts_ms``, space separated) and word
messages (``word n``, space separated). Every parser keeps invalid rows with a
status instead of failing, so callers can route them to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.text import field, java_trim, split_fields, strict_int, strict_long, to_double
from eventloom.functions.timefmt import epoch_millis_to_ts, parse_datetime
from eventloom.operators.partitions import spread

# Broker topics of activity messages: coordinate form, province form, and an
# audit topic that carries either form.
GEO_TOPIC = "act.geo"
PROV_TOPIC = "act.prov"
AUDIT_TOPIC = "act.audit"
ACTIVITY_TOPICS = (GEO_TOPIC, PROV_TOPIC)
RECORD_KEY = ["topic", "kpartition", "koffset"]

# Field counts of the two activity line forms.
PROV_FIELDS = 5
GEO_FIELDS = 7

# Line prefix that marks a message to reject.
REJECT_MARKER = "abort"


def distinct_records(df: DataFrame, rows: int | None = None) -> DataFrame:
    """One row per broker record; replayed copies of a record are identical.

    Because copies are identical in every column, a hash ``distinct`` over the
    projected columns (which include the record key) is the same as keeping one
    row per key, and it aggregates map-side without sorting. Where the number of
    ``rows`` is known, a large table is spread over as many tasks as it needs.
    """
    return (df if rows is None else spread(df, rows, RECORD_KEY)).distinct()


def with_fields(df: DataFrame, text_col: str, sep: str, out: str = "_f") -> DataFrame:
    """Add the split of ``text_col`` as an array column ``out``, computed once per row.

    The one-element ``explode`` makes the split a real column that later filters
    and projections read, instead of a shared expression the optimizer would
    repeat inside every field test.
    """
    return df.select("*", F.explode(F.array(split_fields(text_col, sep))).alias(out))


def computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` as real columns, each computed once per row for all later filters and projections."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def parse_activity(log: DataFrame, topics: tuple[str, ...] | None = ACTIVITY_TOPICS,
                   require_time: bool = False, require_point: bool = True) -> DataFrame:
    """Parse activity messages into typed columns plus a ``valid`` flag.

    The line form follows the topic: ``act.geo`` is the 7-field form, ``act.prov``
    the 5-field form, and ``act.audit`` the 7-field form when the line has at least
    seven fields. Text fields are kept verbatim. ``event_time`` is field 3 read as
    UTC, null when it is not a real date-time; with ``require_time`` such a line is
    invalid. Coordinates that are no numbers make a line invalid unless
    ``require_point`` is false. Rows are not deduplicated here.
    """
    if topics is not None:
        log = log.filter(F.col("topic").isin(list(topics)))
    f = F.col("_f")
    typed = {"_type": strict_int(field(f, 4)), "_lon": to_double(field(f, 6)), "_lat": to_double(field(f, 7)),
             "_time": parse_datetime(field(f, 3))}
    # Fields that decide validity are read once; the others stay expressions, which cost nothing where nobody asks for them.
    checked = ["_type"] + ["_lon", "_lat"] * require_point + ["_time"] * require_time
    read = computed(with_fields(log, "line", ","), {name: typed[name] for name in checked})
    event_type, lon, lat, event_time = (F.col(name) if name in checked else column for name, column in typed.items())
    n = F.size(f)
    is_geo = ((F.col("topic") == GEO_TOPIC)
              | ((F.col("topic") == AUDIT_TOPIC) & (n >= GEO_FIELDS)))
    placed = lon.isNotNull() & lat.isNotNull() if require_point else F.lit(True)
    valid = (F.when(is_geo, (n >= GEO_FIELDS) & placed)
             .otherwise(n >= PROV_FIELDS)) & event_type.isNotNull()
    if require_time:
        valid = valid & event_time.isNotNull()
    return read.select(
        *log.columns,
        F.when(is_geo, F.lit("geo")).otherwise(F.lit("prov")).alias("form"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        field(f, 1).alias("uid"),
        field(f, 2).alias("aid"),
        field(f, 3).alias("time_text"),
        event_time.alias("event_time"),
        event_type.alias("event_type"),
        F.when(~is_geo, field(f, 5)).alias("province"),
        F.when(is_geo, lon).alias("longitude"),
        F.when(is_geo, lat).alias("latitude"),
    )


def valid_activity(log: DataFrame, topics: tuple[str, ...] | None = ACTIVITY_TOPICS,
                   require_time: bool = False, columns: list[str] | None = None,
                   dedupe: bool = True, require_point: bool = True, rows: int | None = None) -> DataFrame:
    """Valid activity records, one per broker record, projected to ``columns``.

    The projection happens before deduplication so the shuffle carries only the
    columns the caller needs; copies are identical, so filtering first is safe.
    ``rows`` is the size of the log, where known.
    """
    parsed = parse_activity(log, topics, require_time, require_point).filter("valid")
    cols = RECORD_KEY + [c for c in (columns or []) if c not in RECORD_KEY]
    out = parsed.select(*cols)
    return distinct_records(out, rows) if dedupe else out


def parse_traffic(lines: DataFrame, fields_required: int = 3) -> DataFrame:
    """Parse ``sensor_id car_count ts_ms`` lines split on single spaces.

    ``car_count`` (field 2) and ``ts_ms`` (field 3) are trimmed and must be
    integers of an optional sign and digits. With ``fields_required=2`` the time
    field is optional and ignored for validity.
    """
    f = F.col("_f")
    read = computed(with_fields(lines, "line", " "), {
        "_car": strict_int(java_trim(field(f, 2))), "_ts": strict_long(java_trim(field(f, 3)))})
    # A field that is read stands in the line, so the line is long enough.
    valid = F.col("_car").isNotNull()
    if fields_required >= 3:
        valid = valid & F.col("_ts").isNotNull()
    return read.select(
        *lines.columns,
        valid.alias("valid"),
        F.when(valid, field(f, 1)).alias("sensor"),
        F.when(valid, F.col("_car")).alias("car_count"),
        F.when(valid, F.col("_ts")).alias("ts_ms"),
    )


def valid_traffic(lines: DataFrame, fields_required: int = 3) -> DataFrame:
    out = parse_traffic(lines, fields_required).filter("valid").drop("valid")
    if fields_required >= 3:
        out = out.withColumn("event_ts", epoch_millis_to_ts(F.col("ts_ms")))
    return out


def parse_counter(lines: DataFrame, reject_marker: str | None = None) -> DataFrame:
    """Parse ``word n`` messages split on single spaces.

    ``n`` (field 2, untrimmed) must be a 32-bit integer of an optional sign and
    digits; extra fields are ignored. With ``reject_marker`` a line starting with
    it is rejected first. Adds ``status`` (accepted or rejected), ``reason``
    (marker or format), ``word`` and ``n``.
    """
    f = F.col("_f")
    read = computed(with_fields(lines, "line", " "), {"_n": strict_int(field(f, 2))})
    reason = F.when(F.col("_n").isNull(), F.lit("format"))
    if reject_marker is not None:
        marked = F.col("line").startswith(reject_marker)
        reason = F.when(marked, F.lit("marker")).otherwise(reason)
    accepted = reason.isNull()
    return read.select(
        *lines.columns,
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.when(accepted, field(f, 1)).alias("word"),
        F.when(accepted, F.col("_n")).alias("n"),
    )


def valid_counter(lines: DataFrame, reject_marker: str | None = None) -> DataFrame:
    return parse_counter(lines, reject_marker).filter(F.col("status") == "accepted")


def tokenize(df: DataFrame, text_col: str, sep: str = " ", token_col: str = "token",
             pos_col: str | None = None) -> DataFrame:
    """One row per token of ``text_col`` split on ``sep`` (trailing empties dropped)."""
    tokens = split_fields(text_col, sep)
    if pos_col:
        return df.select("*", F.posexplode(tokens).alias(pos_col, token_col))
    return df.select("*", F.explode(tokens).alias(token_col))


def parse_user_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Parse ``id,name`` lines; a line needs at least two fields after the split."""
    lines = with_fields(lines, text_col, ",")
    f = F.col("_f")
    ok = F.coalesce(F.size(f) >= 2, F.lit(False))
    return lines.select(
        *[c for c in lines.columns if c != "_f"],
        ok.alias("valid"),
        F.when(ok, field(f, 1)).alias("id"),
        F.when(ok, field(f, 2)).alias("name"),
    )


def parse_delimited(lines: DataFrame, text_col: str, sep: str, spec: list[tuple], min_fields: int,
                    keep: list[str] | None = None) -> DataFrame:
    """Schema-driven parse of delimited lines by field position.

    ``spec`` lists ``(name, position, type, trim)``: 1-based position, a Spark
    type name (``string``, ``int``, ``bigint``, ``double``) and whether to trim the
    field first. Integers must be an optional sign and digits. A line is valid
    when it has at least ``min_fields`` fields (after dropping trailing empty
    ones) and every typed field parses; extra fields are ignored. Invalid lines
    keep nulls in the parsed columns and ``valid = false``.
    """
    split = with_fields(lines, text_col, sep)
    f = F.col("_f")
    parsed, checks = [], [F.size(f) >= min_fields]
    for name, position, typ, trim in spec:
        raw = field(f, position)
        raw = java_trim(raw) if trim else raw
        if typ in ("int", "integer"):
            value = strict_int(raw)
        elif typ in ("bigint", "long"):
            value = strict_long(raw)
        elif typ == "double":
            value = to_double(raw)
        else:
            value = raw
        if typ != "string":
            checks.append(value.isNotNull())
        parsed.append((name, value))
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    valid = F.coalesce(valid, F.lit(False))
    base = keep if keep is not None else [c for c in lines.columns]
    return split.select(*base, valid.alias("valid"),
                        *[F.when(valid, value).alias(name) for name, value in parsed])


def fail_on_invalid(df: DataFrame, valid_col: str = "valid", message: str = "invalid record") -> DataFrame:
    """Stop the job at the first invalid row, as a strict pipeline would, instead of quarantining it."""
    return df.withColumn(valid_col, F.when(F.col(valid_col), F.lit(True))
                         .otherwise(F.raise_error(F.lit(message)).cast("boolean")))


def status_label(valid: Column, ok: str = "ok", bad: str = "invalid") -> Column:
    return F.when(valid, F.lit(ok)).otherwise(F.lit(bad))


def number_file_lines(lines: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``line_no`` (1-based) from each line's byte offset within its file.

    A distributed ordered count per (folder, shard), so a large file is not one task.
    """
    from eventloom.operators.running import ROWS_PER_BUCKET, number_rows
    numbered = number_rows(lines, ["folder", "shard"], ["byte_offset"], "line_no",
                           rows_per_bucket or ROWS_PER_BUCKET)
    return numbered.withColumn("line_no", F.col("line_no").cast("int"))
