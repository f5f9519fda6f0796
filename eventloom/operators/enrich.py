"""Dimension lookups and location enrichment as joins.

Per-row lookups of the source jobs (a database query, a geocoding request per
message) become left joins: the dimension is first reduced to one row per key,
so fact rows never multiply, and a miss gives nulls. The joins are lazy and carry no
hints: adaptive execution broadcasts a side by its measured size, and every run
reads the tables as they are then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def latest_by(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Runs as a hash aggregate with map-side partial ``max_by``, so a hot key never
    gathers its rows in one task.
    """
    rest = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in rest])
    picked = (df.groupBy(*key)
              .agg(F.max_by(packed, F.struct(*[F.col(c) for c in order])).alias("_row")))
    return picked.select(*key, *[F.col("_row." + c).alias(c) for c in rest])


def current_versions(dim: DataFrame, key: str = "aid", version: str = "version") -> DataFrame:
    """The highest-version row per key of a versioned dimension (a null name stays null)."""
    return latest_by(dim, [key], [version])


def lookup_join(fact: DataFrame, dim: DataFrame, on: str | list[str], columns: dict[str, str]) -> DataFrame:
    """Left join ``columns`` (dimension name -> output name) of a one-row-per-key dimension."""
    keys = [on] if isinstance(on, str) else list(on)
    small = dim.select(*keys, *[F.col(src).alias(dst) for src, dst in columns.items()])
    return fact.join(small, keys, "left")


# --- bounding-box reverse geocoding -------------------------------------------------

BOX_COLUMNS = ["region_id", "province", "min_lon", "min_lat", "max_lon", "max_lat"]


def _cell(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(size)).cast("long")


def box_grid(boxes: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Index boxes by grid cell: one row per cell with the boxes that touch it.

    Each cell carries its candidate boxes as an array ordered by ``region_id``, so
    a point needs one equi-join on its cell and a scan of a short array.
    """
    cells = boxes.select(
        *BOX_COLUMNS,
        F.explode(F.sequence(_cell(F.col("min_lon"), cell_deg), _cell(F.col("max_lon"), cell_deg))).alias("cx"),
    ).select(
        "*",
        F.explode(F.sequence(_cell(F.col("min_lat"), cell_deg), _cell(F.col("max_lat"), cell_deg))).alias("cy"),
    )
    return (cells.groupBy("cx", "cy")
            .agg(F.sort_array(F.collect_list(F.struct(*BOX_COLUMNS))).alias("boxes")))


def assign_box_province(df: DataFrame, boxes: DataFrame, lon: str = "longitude", lat: str = "latitude",
                        out: str = "province", cell_deg: float = 1.0) -> DataFrame:
    """Province of the box with ``min <= coordinate < max`` on both axes.

    The lowest ``region_id`` wins where boxes overlap; a point outside every box
    or with a NaN coordinate gets null. Fact rows are neither multiplied nor
    shuffled where adaptive execution finds the grid small enough to broadcast.
    """
    grid = box_grid(boxes, cell_deg)
    x, y = F.col(lon), F.col(lat)
    keyed = df.withColumn("_cx", F.when(~F.isnan(x), _cell(x, cell_deg))) \
              .withColumn("_cy", F.when(~F.isnan(y), _cell(y, cell_deg)))
    joined = keyed.join(grid, (keyed["_cx"] == grid["cx"]) & (keyed["_cy"] == grid["cy"]), "left")
    hits = F.filter("boxes", lambda b: (b["min_lon"] <= x) & (x < b["max_lon"])
                    & (b["min_lat"] <= y) & (y < b["max_lat"]))
    cols = [c for c in df.columns if c != out]
    return joined.select(*[keyed[c] for c in cols], F.get(hits, 0)["province"].alias(out))


# --- recorded geocoding-service replies ---------------------------------------------

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
PROVINCE_PATH = "$.regeocode.addressComponent.province"


def reply_outcome(status: Column, body: Column) -> tuple[Column, Column]:
    """Classify one service reply: (outcome, province).

    Outcomes: ``timeout`` (no status), ``http_error`` (status not 200), ``bad_json``
    (body not JSON), ``province`` (a non-empty JSON string at the province path),
    otherwise ``empty``. The province is returned only for outcome ``province``.
    """
    # The value ends where both brackets close, so text after it fits at most one of these.
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT_JSON)
    named = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "v string", STRICT_JSON)["v"]
    is_json = (F.size(listed) == 1) & (named.isNotNull() | (F.trim(body) == "null"))
    doc = F.try_parse_json(body)
    value = F.try_variant_get(doc, PROVINCE_PATH, "variant")
    text = F.try_variant_get(doc, PROVINCE_PATH, "string")
    # Objects that name a key twice have no variant form; the text at the path decides there.
    plain = F.get_json_object(body, PROVINCE_PATH)
    text = F.when(doc.isNotNull(), text).when(~plain.rlike(r"^[\[{]"), plain)
    is_text = (doc.isNull() | (F.schema_of_variant(value) == F.lit("STRING"))) & (F.length(text) > 0)
    outcome = (F.when(status.isNull(), F.lit("timeout"))
               .when(status != 200, F.lit("http_error"))
               .when(~F.coalesce(is_json, F.lit(False)), F.lit("bad_json"))
               .when(F.coalesce(is_text, F.lit(False)), F.lit("province"))
               .otherwise(F.lit("empty")))
    return outcome, F.when(outcome == "province", text)


def resolve_replies(replies: DataFrame) -> DataFrame:
    """One row per requested coordinate pair, decided by its latest reply.

    The deciding reply has the latest ``requested_at``, ties to the highest
    ``request_id``. Columns: lon, lat, replies, status, body, outcome, province.
    """
    per_point = (replies.groupBy("lon", "lat")
                 .agg(F.count(F.lit(1)).alias("replies"),
                      F.max_by(F.struct("status", "body"),
                               F.struct("requested_at", "request_id")).alias("_r")))
    outcome, province = reply_outcome(F.col("_r.status"), F.col("_r.body"))
    return per_point.select("lon", "lat", "replies", F.col("_r.status").alias("status"),
                            F.col("_r.body").alias("body"), outcome.alias("outcome"),
                            province.alias("province"))


def assign_service_province(df: DataFrame, resolved: DataFrame, lon: str = "longitude",
                            lat: str = "latitude", out: str = "province") -> DataFrame:
    """Attach the province of each row's coordinates from resolved replies (null if none)."""
    table = resolved.select(F.col("lon").alias("_lon"), F.col("lat").alias("_lat"),
                            F.col("province").alias("_province"))
    joined = df.join(table, (F.col(lon) == F.col("_lon")) & (F.col(lat) == F.col("_lat")), "left")
    cols = [c for c in df.columns if c != out]
    return joined.select(*cols, F.col("_province").alias(out))
