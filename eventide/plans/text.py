"""Jobs over free-text lines: transforms, tokens, word counts, text files and labeled sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import split_tokens
from eventide.operators.ordering import ordered_scan, running_count
from eventide.operators.transforms import filter_prefix, map_upper, tag_with_shard
from eventide.plans.common import distinct_messages_sql, messages
from eventide.sinks.tables import new_folder
from eventide.sinks.text import write_lines_by_day
from eventide.sources.landing import read_landing

TOKEN_ORDER = ["arrival_ts", "shard", "msg_offset", "pos"]


def text_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages(spark, base_dir, "text_lines")


def map_upper_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each text line upper-cased with the full Unicode mapping."""
    return map_upper(text_messages(spark, base_dir)).select("shard", "msg_offset", "upper")


def map_partition_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each upper-cased line prefixed with its shard index and ':'."""
    return tag_with_shard(text_messages(spark, base_dir)).select("shard", "msg_offset", "tagged")


def tokens(msgs: DataFrame, upper: bool = False) -> DataFrame:
    """One row per token: split at each single space, trailing empty tokens dropped."""
    out = msgs.select("shard", "msg_offset", "arrival_ts",
                      F.posexplode(split_tokens("line", " ")).alias("pos", "word"))
    if upper:
        out = out.withColumn("word", F.upper("word"))
    return out


def flat_map_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token of every line, upper-cased, with its position."""
    return tokens(text_messages(spark, base_dir), upper=True).select("shard", "msg_offset", "pos", "word")


def filter_prefix_a(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines starting with the capital letter A (exactly; a leading space does not match)."""
    return filter_prefix(text_messages(spark, base_dir), "A").select("shard", "msg_offset", "line")


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every token, its word's count so far in arrival order (then position)."""
    toks = tokens(text_messages(spark, base_dir))
    out = ordered_scan(toks, [running_count("count")], by=["word"], order=TOKEN_ORDER)
    return out.select("shard", "msg_offset", "pos", "word", "count")


def running_fold_words(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Seeded fold of each word's occurrences: the newest token carrying the total so far."""
    toks = tokens(text_messages(spark, base_dir))
    out = ordered_scan(toks, [running_count("count")], by=["word"], order=TOKEN_ORDER)
    return out.select("shard", "msg_offset", "pos", "word", (F.col("count") + F.lit(seed)).alias("count"))


def word_count_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final count of every word (grouped form of the running count)."""
    return tokens(text_messages(spark, base_dir)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def union_text_and_control(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the text and control tables, replays included, tagged by source."""
    text = read_landing(spark, base_dir, "text_lines").withColumn("source", F.lit("text"))
    control = read_landing(spark, base_dir, "control_lines").withColumn("source", F.lit("control"))
    cols = ["source", "shard", "msg_offset", "arrival_ts", "line"]
    return text.select(*cols).unionByName(control.select(*cols))


def labeled_lines(msgs: DataFrame, label: str = "text") -> DataFrame:
    """Each message as ``label> line`` with the UTC day of its arrival."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("arrival_ts") / F.lit(86_400_000_000)).cast("int"))
    return msgs.select("shard", "msg_offset", utc_day.alias("day"),
                       F.concat(F.lit(label + "> "), F.col("line")).alias("out_line"))


def sink_labeled_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each message as ``text> line`` into text files by arrival day and return what was written, with its message."""
    labeled = labeled_lines(text_messages(spark, base_dir))
    write_lines_by_day(labeled, out_dir or new_folder(spark, "labeled_lines"))
    return labeled


# -- the same jobs in SQL (DuckDB), used to check them ---------------------------
# DuckDB's upper() keeps 'ß' (U+00DF) as is, where the full mapping gives 'SS',
# so the statements spell that mapping out.

_TEXT = f"text_msgs AS ({distinct_messages_sql('text_lines')})"
_UPPER = "upper(replace({0}, 'ß', 'ss'))"

_TOKENS_SQL = f"""WITH {_TEXT},
stripped AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
                 ELSE string_split(rtrim(line, ' '), ' ') END AS parts
  FROM text_msgs),
tokens AS (
  SELECT shard, msg_offset, arrival_ts, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS word
  FROM stripped)"""

MAP_UPPER_SQL = f"""WITH {_TEXT} SELECT shard, msg_offset, {_UPPER.format('line')} AS upper FROM text_msgs"""

MAP_PARTITION_TAG_SQL = f"""WITH {_TEXT}
SELECT shard, msg_offset, CAST(shard AS VARCHAR) || ':' || {_UPPER.format('line')} AS tagged FROM text_msgs"""

FLAT_MAP_WORDS_SQL = _TOKENS_SQL + f"""
SELECT shard, msg_offset, pos, {_UPPER.format('word')} AS word FROM tokens"""

FILTER_PREFIX_SQL = f"""WITH {_TEXT} SELECT shard, msg_offset, line FROM text_msgs WHERE starts_with(line, 'A')"""

RUNNING_WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT shard, msg_offset, pos, word,
       CAST(count(*) OVER (PARTITION BY word ORDER BY arrival_ts, shard, msg_offset, pos ROWS UNBOUNDED PRECEDING)
            AS BIGINT) AS count
FROM tokens"""

RUNNING_FOLD_SQL = RUNNING_WORD_COUNT_SQL

WORD_COUNT_TOTALS_SQL = _TOKENS_SQL + """
SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY word"""

UNION_ALL_SQL = """
SELECT 'text' AS source, shard, msg_offset, timezone('UTC', arrival_ts) AS arrival_ts, line FROM text_lines
UNION ALL
SELECT 'control', shard, msg_offset, timezone('UTC', arrival_ts), line FROM control_lines"""

SINK_LABELED_LINES_SQL = f"""WITH {_TEXT}
SELECT shard, msg_offset, CAST(arrival_ts AS DATE) AS day, 'text> ' || line AS out_line FROM text_msgs"""

LAND_TEXT_STREAM_SQL = f"""WITH {_TEXT} SELECT shard, msg_offset, line FROM text_msgs"""

READ_TEXT_FILE_SQL = f"""WITH {_TEXT} SELECT line FROM text_msgs"""
