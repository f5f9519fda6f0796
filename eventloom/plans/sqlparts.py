"""Shared fragments of the reference SQL (DuckDB dialect)."""


def split_sql(col: str, sep: str) -> str:
    """Split dropping trailing empty fields; '' gives [''], separators only give []."""
    return (f"(CASE WHEN {col} = '' THEN [''] "
            f"WHEN regexp_full_match({col}, '{sep}+') THEN []::VARCHAR[] "
            f"ELSE string_split(regexp_replace({col}, '{sep}+$', ''), '{sep}') END)")


def int_sql(expr: str, typ: str = "INTEGER") -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {typ}) END)"


def ts_sql(expr: str) -> str:
    return ("(CASE WHEN regexp_full_match(" + expr + ", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
            "THEN timezone('UTC', try_strptime(" + expr + ", '%Y-%m-%d %H:%M:%S')) END)")


def ms_ts_sql(expr: str) -> str:
    return f"timezone('UTC', make_timestamp(({expr}) * 1000))"


# Distinct activity records of both line forms with typed fields and validity.
ACTIVITY_PARSED_CTE = f"""
act_raw AS (
  SELECT DISTINCT topic, kpartition, koffset, kts, msg_key, line FROM activity_log
), act_split AS (
  SELECT *, {split_sql('line', ',')} AS f FROM act_raw
), act_typed AS (
  SELECT topic, kpartition, koffset, kts, f,
         (topic = 'act.geo' OR (topic = 'act.audit' AND len(f) >= 7)) AS is_geo,
         f[1] AS uid, f[2] AS aid, f[3] AS time_text,
         {int_sql('f[4]')} AS event_type,
         TRY_CAST(f[6] AS DOUBLE) AS lon, TRY_CAST(f[7] AS DOUBLE) AS lat,
         {ts_sql('f[3]')} AS event_time
  FROM act_split
), act AS (
  SELECT *,
         coalesce(event_type IS NOT NULL AND CASE WHEN is_geo THEN len(f) >= 7 AND lon IS NOT NULL AND lat IS NOT NULL
                                            ELSE len(f) >= 5 END, false) AS valid,
         -- as valid, but the coordinates may be anything
         event_type IS NOT NULL AND len(f) >= CASE WHEN is_geo THEN 7 ELSE 5 END AS complete,
         CASE WHEN NOT is_geo THEN f[5] END AS province
  FROM act_typed
)"""

# Distinct records of both line forms for jobs that read no coordinates.
USER_RECORDS_CTE = ACTIVITY_PARSED_CTE + """,
u AS (SELECT topic, kpartition, koffset, kts, uid, aid, event_type, event_time FROM act
      WHERE topic IN ('act.geo', 'act.prov') AND complete)"""

# Latest geocoding reply per coordinate pair, classified.
REPLIES_RESOLVED_CTE = """
rep_ranked AS (
  SELECT *, count(*) OVER (PARTITION BY lon, lat) AS replies,
         row_number() OVER (PARTITION BY lon, lat ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM geo_replies
), rep AS (
  SELECT lon, lat, replies, status, body,
         CASE WHEN status IS NULL THEN 'timeout'
              WHEN status <> 200 THEN 'http_error'
              WHEN NOT coalesce(json_valid(body), false) THEN 'bad_json'
              WHEN json_type(json_extract(body, '$.regeocode.addressComponent.province')) = 'VARCHAR'
                   AND length(json_extract_string(body, '$.regeocode.addressComponent.province')) > 0 THEN 'province'
              ELSE 'empty' END AS outcome
  FROM rep_ranked WHERE rn = 1
), rep_resolved AS (
  SELECT *, CASE WHEN outcome = 'province'
                 THEN json_extract_string(body, '$.regeocode.addressComponent.province') END AS province
  FROM rep
)"""

# Current row per activity id.
CURRENT_NAMES_CTE = """
names AS (
  SELECT aid, name, version, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY aid ORDER BY version DESC) AS rn FROM activities
  ) WHERE rn = 1
)"""

# Box province per distinct coordinate pair of valid geo records.
BOX_PROVINCE_CTE = """
pts AS (SELECT DISTINCT lon, lat FROM act WHERE valid AND is_geo),
box_hit AS (
  SELECT lon, lat, province AS box_province FROM (
    SELECT p.lon, p.lat, b.province,
           row_number() OVER (PARTITION BY p.lon, p.lat ORDER BY b.region_id) AS rn
    FROM pts p JOIN province_boxes b
      ON b.min_lon <= p.lon AND p.lon < b.max_lon AND b.min_lat <= p.lat AND p.lat < b.max_lat
    WHERE NOT isnan(p.lon) AND NOT isnan(p.lat)
  ) WHERE rn = 1
)"""


def bucket_sql(expr: str, step_us: int, back: str = "0") -> str:
    """Epoch-aligned bucket start of a timestamp, ``back`` steps earlier, as TIMESTAMPTZ."""
    return (f"timezone('UTC', make_timestamp((epoch_us({expr}) - (epoch_us({expr}) % {step_us}) "
            f"+ CASE WHEN epoch_us({expr}) % {step_us} < 0 THEN -{step_us} ELSE 0 END) - ({back}) * {step_us}))")
