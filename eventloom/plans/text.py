"""Jobs over text lines (``text_files``: path, line_no, written_at, line) and places."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators import hierarchy, records
from eventloom.plans.counters import token_counts
from eventloom.plans.sqlparts import split_sql
from eventloom.sources.tables import read_table


def _text(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_files")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per space-separated token of every line, with its 0-based position."""
    lines = _text(spark, folder).select("path", "line_no", "line")
    tokens = records.tokenize(lines, "line", " ", "token", "pos")
    return tokens.select("path", "line_no", F.col("pos").cast("int").alias("pos"), "token")


def stream_token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final token frequencies over all lines (the state a line stream ends with)."""
    return token_counts(_text(spark, folder), "line", " ")


def batch_word_count_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of comma-separated tokens over all lines (see ``write_headerless_csv``)."""
    return token_counts(_text(spark, folder), "line", ",")


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Replace the folder ``path`` with headerless CSV files of ``df`` (one per task).

    An empty token is written quoted (``""``) and a null as an empty field, so
    both read back as they were.
    """
    from eventloom.sources.files import write_csv
    write_csv(df, path)


def expand_place_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Each place as three rows, one per level of its country / province / city path."""
    places = read_table(spark, folder, "places")
    return hierarchy.expand_levels(places, ["country", "province", "city"], ["place_id", "name"])


# --- reference SQL -----------------------------------------------------------------

TOKENIZE_SQL = f"""SELECT path, line_no, (pos - 1)::INTEGER AS pos, token FROM (
  SELECT path, line_no, unnest({split_sql('line', ' ')}) AS token,
         unnest(range(1, len({split_sql('line', ' ')}) + 1)) AS pos FROM text_files)"""

TOKEN_COUNT_SQL = f"""SELECT word, count(*)::BIGINT AS counts FROM (
  SELECT unnest({split_sql('line', ' ')}) AS word FROM text_files) GROUP BY word"""

CSV_WORD_COUNT_SQL = f"""SELECT word, count(*)::BIGINT AS counts FROM (
  SELECT unnest({split_sql('line', ',')}) AS word FROM text_files) GROUP BY word"""

PLACE_LEVELS_SQL = """SELECT place_id, name, level::INTEGER AS level, [country, province, city][1:level] AS path
FROM places, range(1, 4) t(level)"""


def directory_word_count(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Space-separated token counts over every file below the given folders, subfolders included."""
    from eventloom.sources.files import scan_tree
    return token_counts(scan_tree(spark, roots), "value", " ")


def parse_user_lines(lines: DataFrame, resource=None) -> tuple[DataFrame, DataFrame]:
    """Parse ``id,name`` lines in per-partition batches: (users, quarantined lines).

    ``resource`` is opened once per partition around the parsing, as a database
    connection or client would be.
    """
    from eventloom.operators import partitions
    from eventloom.operators.partitions import NoResource, map_partitions, split_user_line
    from eventloom.session import ship_by_value

    ship_by_value(partitions)
    resource = resource or NoResource

    def parse(_handle, batch):
        parsed = split_user_line(batch["value"])
        return pd.concat([batch[["value"]].reset_index(drop=True), parsed.reset_index(drop=True)], axis=1)

    out = map_partitions(lines.select("value"), resource, parse,
                         "value string, valid boolean, id string, name string")
    return (out.filter("valid").select("id", "name"),
            out.filter("not valid").select("value"))
