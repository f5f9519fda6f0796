"""Jobs over word messages (``counter_lines``: seq, topic, partition, offset, arrival_ts, ``word n``).

Order-sensitive jobs (running totals, counts, maxima, count windows) follow the
arrival order ``seq`` and run through the bucketed prefix scans of
``eventloom.operators.running``, so a heavy word is never one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.text import field
from eventloom.operators import records, windows
from eventloom.operators.running import ROWS_PER_BUCKET, running_aggregate
from eventloom.plans.sqlparts import int_sql, split_sql
from eventloom.sources.broker import read_pattern
from eventloom.sources.tables import read_table

# Hash that mirrors word totals in the key-value store.
WORD_TOTAL_HASH = "wordcount"
# Topic pattern of the word-count broker topics (whole-name match).
WORD_TOPIC_PATTERN = "wc-topic-[0-9]"
# Label of the running word-total job in the changelog table.
WORD_TOTAL_LABEL = "wordcount"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "counter_lines")


def messages(spark: SparkSession, folder: str, reject_marker: str | None = None) -> DataFrame:
    return records.valid_counter(_lines(spark, folder), reject_marker)


# --- validation --------------------------------------------------------------------

def validate_counter_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every message accepted or rejected with a reason (marker first, then format)."""
    parsed = records.parse_counter(_lines(spark, folder), records.REJECT_MARKER)
    return parsed.select("seq", "status", "reason", "word", "n")


# --- aggregates --------------------------------------------------------------------

def word_totals(msgs: DataFrame) -> DataFrame:
    return msgs.groupBy("word").agg(F.sum(F.col("n").cast("long")).alias("total"))


def word_totals_to_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Final hash ``wordcount``: one field per word, the sum of its numbers as text."""
    totals = word_totals(messages(spark, folder))
    return totals.select(F.lit(WORD_TOTAL_HASH).alias("hash"), F.col("word").alias("field"),
                         F.col("total").cast("string").alias("value"))


def group_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per lower-cased word: total, message count and distinct original spellings."""
    m = messages(spark, folder).withColumn("key", F.lower("word"))
    return m.groupBy("key").agg(F.sum(F.col("n").cast("long")).alias("total"),
                                F.count(F.lit(1)).alias("lines"),
                                F.count_distinct("word").alias("spellings"))


def map_state_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per (topic, word): the final content of a per-topic map of word totals."""
    m = messages(spark, folder)
    return m.groupBy("topic", "word").agg(F.sum(F.col("n").cast("long")).alias("total"))


def whole_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count of each distinct whole line, marker lines rejected."""
    lines = _lines(spark, folder).filter(~F.col("line").startswith(records.REJECT_MARKER))
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("counts"))


def approx_frequent_words(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Words carried by at least ``share`` of all valid messages, with their counts.

    Counts are exact (partial aggregation per task keeps the shuffle to one row
    per word and task), which is within any error bound; the threshold compares
    with the total number of valid messages from a scalar subquery.
    """
    m = messages(spark, folder)
    counts = m.groupBy("word").agg(F.count(F.lit(1)).alias("est_count"))
    total = m.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("est_count") >= F.lit(share) * total)


# --- running traces ----------------------------------------------------------------

def running_sum_trace(spark: SparkSession, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """With each valid message, the running total of its word's numbers."""
    m = messages(spark, folder).select("seq", "word", "n")
    return running_aggregate(m, ["word"], ["seq"], "n", "sum", "running_total",
                             rows_per_bucket=rows_per_bucket,
                             range_source=_lines(spark, folder)).select("seq", "word", "n", "running_total")


def reject_marker_running_sum(spark: SparkSession, folder: str,
                              rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Running total per word over accepted messages; marker and malformed lines are rejected."""
    m = messages(spark, folder, records.REJECT_MARKER).select("seq", "word", "n")
    return running_aggregate(m, ["word"], ["seq"], "n", "sum", "running_total",
                             rows_per_bucket=rows_per_bucket,
                             range_source=_lines(spark, folder)).select("seq", "word", "n", "running_total")


def running_max_trace(spark: SparkSession, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """With each valid message, the highest number its word has carried so far (negatives kept)."""
    m = messages(spark, folder).select("seq", "word", "n")
    return running_aggregate(m, ["word"], ["seq"], "n", "max", "running_max",
                             rows_per_bucket=rows_per_bucket,
                             range_source=_lines(spark, folder)).select("seq", "word", "n", "running_max")


def stateful_count_trace(spark: SparkSession, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """With each message whose first field is non-empty, the running message count of that word."""
    lines = records.with_fields(_lines(spark, folder).select("seq", "line"), "line", " ")
    m = lines.select("seq", field(F.col("_f"), 1).alias("word")).filter(
        F.col("word").isNotNull() & (F.col("word") != ""))
    return running_aggregate(m, ["word"], ["seq"], None, "count", "running_count",
                             rows_per_bucket=rows_per_bucket,
                             range_source=_lines(spark, folder)).select("seq", "word", "running_count")


def running_reduce_trace(spark: SparkSession, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Running fold per lower-cased word: the first-seen spelling and the running total."""
    m = messages(spark, folder).select("seq", "word", "n", F.lower("word").alias("_key"),
                                       F.struct("seq", "word").alias("_first"))
    summed = running_aggregate(m, ["_key"], ["seq"], "n", "sum", "total", rows_per_bucket=rows_per_bucket,
                               range_source=_lines(spark, folder))
    firsts = running_aggregate(summed, ["_key"], ["seq"], "_first", "min", "_seen",
                               rows_per_bucket=rows_per_bucket, range_source=_lines(spark, folder))
    return firsts.select("seq", F.col("_seen.word").alias("word"), "total")


def changelog_table(spark: SparkSession, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Labelled changelog of the running word-total job: one record per valid message.

    In a batch run every record belongs to micro-batch 0; the streaming form
    (``eventloom.streaming.jobs``) stamps the emitting micro-batch.
    """
    m = messages(spark, folder).select("seq", "word", "n")
    traced = running_aggregate(m, ["word"], ["seq"], "n", "sum", "total", rows_per_bucket=rows_per_bucket,
                               range_source=_lines(spark, folder))
    return traced.select(F.lit(WORD_TOTAL_LABEL).alias("label"), F.lit(0).cast("long").alias("batch_id"),
                         "seq", "word", "total")


# --- count windows -----------------------------------------------------------------

def word_count_windows(spark: SparkSession, folder: str, n: int = 5,
                       rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Sum of each run of ``n`` consecutive messages of a word; incomplete runs dropped."""
    m = messages(spark, folder).select("seq", "word", "n")
    return windows.count_windows(m, ["word"], "seq", "n", n, rows_per_bucket, _lines(spark, folder)) \
        .select("word", "window_no", "total")


def global_count_windows(spark: SparkSession, folder: str, n: int = 5,
                         rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Sum of each run of ``n`` consecutive valid messages of the whole stream."""
    m = messages(spark, folder).select("seq", "n")
    return windows.count_windows(m, [], "seq", "n", n, rows_per_bucket, _lines(spark, folder)) \
        .select("window_no", "total", "first_seq", "last_seq")


# --- broker reads and token counts --------------------------------------------------

def broker_pattern_read(spark: SparkSession, folder: str, pattern: str = WORD_TOPIC_PATTERN) -> DataFrame:
    """Rows of every topic whose whole name matches ``pattern``, unchanged."""
    return read_pattern(_lines(spark, folder), pattern).select(
        "seq", "topic", "kpartition", "koffset", "arrival_ts", "line")


def token_counts(lines: DataFrame, text_col: str = "line", sep: str = " ") -> DataFrame:
    """Occurrences of each token (verbatim, trailing empty tokens dropped)."""
    tokens = records.tokenize(lines.select(text_col), text_col, sep, "word")
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("counts"))


def resumable_pattern_word_count(spark: SparkSession, folder: str, pattern: str = WORD_TOPIC_PATTERN) -> DataFrame:
    """Token counts over every topic matching ``pattern``; ``seq`` identifies a message once."""
    return token_counts(read_pattern(_lines(spark, folder), pattern))


def connect_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor readings and word messages merged into (source, seq, name, amount)."""
    traffic = records.valid_traffic(read_table(spark, folder, "traffic_lines"), 2).select(
        F.lit("traffic").alias("source"), "seq", F.col("sensor").alias("name"), F.col("car_count").alias("amount"))
    words = messages(spark, folder).select(
        F.lit("counter").alias("source"), "seq", F.col("word").alias("name"), F.col("n").alias("amount"))
    return traffic.unionByName(words)


# --- reference SQL -----------------------------------------------------------------

COUNTER_PARSED_CTE = f"""
cl_split AS (SELECT seq, topic, line, {split_sql('line', ' ')} AS f FROM counter_lines),
cl AS (SELECT seq, topic, line, f, f[1] AS word, {int_sql('f[2]')} AS n,
              starts_with(line, 'abort') AS marked FROM cl_split),
cv AS (SELECT * FROM cl WHERE len(f) >= 2 AND n IS NOT NULL)"""

VALIDATE_SQL = f"""WITH {COUNTER_PARSED_CTE}
SELECT seq,
       CASE WHEN NOT marked AND len(f) >= 2 AND n IS NOT NULL THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN marked THEN 'marker' WHEN len(f) >= 2 AND n IS NOT NULL THEN NULL ELSE 'format' END AS reason,
       CASE WHEN NOT marked AND len(f) >= 2 AND n IS NOT NULL THEN word END AS word,
       CASE WHEN NOT marked AND len(f) >= 2 AND n IS NOT NULL THEN n END AS n
FROM cl"""

WORD_HASH_SQL = f"""WITH {COUNTER_PARSED_CTE}
SELECT 'wordcount' AS hash, word AS field, sum(n)::BIGINT::VARCHAR AS value FROM cv GROUP BY word"""

GROUP_REDUCE_SQL = f"""WITH {COUNTER_PARSED_CTE}
SELECT lower(word) AS key, sum(n)::BIGINT AS total, count(*)::BIGINT AS lines, count(DISTINCT word)::BIGINT AS spellings
FROM cv GROUP BY lower(word)"""

MAP_STATE_SQL = f"""WITH {COUNTER_PARSED_CTE}
SELECT topic, word, sum(n)::BIGINT AS total FROM cv GROUP BY topic, word"""

WHOLE_LINE_SQL = """SELECT line, count(*)::BIGINT AS counts FROM counter_lines
WHERE NOT starts_with(line, 'abort') GROUP BY line"""

FREQUENT_WORDS_SQL = f"""WITH {COUNTER_PARSED_CTE}
SELECT word, count(*)::BIGINT AS est_count FROM cv GROUP BY word
HAVING count(*) >= 0.01 * (SELECT count(*) FROM cv)"""

RUNNING_SUM_SQL = f"""WITH {COUNTER_PARSED_CTE}
SELECT seq, word, n, sum(n) OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
       AS running_total FROM cv"""

REJECT_RUNNING_SUM_SQL = f"""WITH {COUNTER_PARSED_CTE}
SELECT seq, word, n, sum(n) OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
       AS running_total FROM cv WHERE NOT marked"""

RUNNING_MAX_SQL = f"""WITH {COUNTER_PARSED_CTE}
SELECT seq, word, n, max(n) OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS running_max FROM cv"""

STATEFUL_COUNT_SQL = f"""WITH {COUNTER_PARSED_CTE}
SELECT seq, word, count(*) OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
       AS running_count FROM cl WHERE word IS NOT NULL AND word <> ''"""

RUNNING_REDUCE_SQL = f"""WITH {COUNTER_PARSED_CTE}
SELECT seq, first_value(word) OVER (PARTITION BY lower(word) ORDER BY seq) AS word,
       sum(n) OVER (PARTITION BY lower(word) ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total
FROM cv"""

WORD_COUNT_WINDOWS_SQL = f"""WITH {COUNTER_PARSED_CTE},
r AS (SELECT word, n, (row_number() OVER (PARTITION BY word ORDER BY seq) - 1) // 5 AS window_no FROM cv)
SELECT word, window_no::BIGINT AS window_no, sum(n)::BIGINT AS total FROM r GROUP BY word, window_no HAVING count(*) = 5"""

GLOBAL_COUNT_WINDOWS_SQL = f"""WITH {COUNTER_PARSED_CTE},
r AS (SELECT seq, n, (row_number() OVER (ORDER BY seq) - 1) // 5 AS window_no FROM cv)
SELECT window_no::BIGINT AS window_no, sum(n)::BIGINT AS total, min(seq) AS first_seq, max(seq) AS last_seq
FROM r GROUP BY window_no HAVING count(*) = 5"""

PATTERN_READ_SQL = """SELECT seq, topic, kpartition, koffset, arrival_ts, line FROM counter_lines
WHERE regexp_full_match(topic, 'wc-topic-[0-9]')"""

PATTERN_WORD_COUNT_SQL = f"""WITH t AS (SELECT unnest({split_sql('line', ' ')}) AS word FROM counter_lines
                    WHERE regexp_full_match(topic, 'wc-topic-[0-9]'))
SELECT word, count(*)::BIGINT AS counts FROM t GROUP BY word"""

CONNECT_STREAMS_SQL = f"""WITH {COUNTER_PARSED_CTE},
tr_split AS (SELECT seq, {split_sql('line', ' ')} AS f FROM traffic_lines),
tr AS (SELECT seq, f[1] AS name, {int_sql('trim(f[2])')} AS amount, len(f) AS nf FROM tr_split)
SELECT 'traffic' AS source, seq, name, amount FROM tr WHERE nf >= 2 AND amount IS NOT NULL
UNION ALL SELECT 'counter', seq, word, n FROM cv"""

CHANGELOG_SQL = f"""WITH {COUNTER_PARSED_CTE}
SELECT 'wordcount' AS label, 0::BIGINT AS batch_id, seq, word,
       sum(n) OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total
FROM cv"""
