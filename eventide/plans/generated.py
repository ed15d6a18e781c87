"""Jobs producing bounded streams from the landing tables: elements, ranges, cyclic lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.common import distinct_messages_sql, messages
from eventide.sources.generated import cyclic, cyclic_sharded, elements, ranked_words, sequence


def source_elements(spark: SparkSession, base_dir: str) -> DataFrame:
    """The control lines, in arrival order, as a list keeping each element's position."""
    return elements(messages(spark, base_dir, "control_lines"), "line",
                    order=["arrival_ts", "shard", "msg_offset"])


def source_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every integer from 1 to the number of distinct reading messages, in parallel."""
    n = messages(spark, base_dir, "reading_lines").count()
    return sequence(spark, 1, n)


def control_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-empty control words, exactly as sent, ranked in code-point order."""
    lines = messages(spark, base_dir, "control_lines").filter(F.col("line") != "")
    return ranked_words(lines.select(F.col("line").alias("word")))


def source_cyclic(spark: SparkSession, base_dir: str, repeats: int = 10) -> DataFrame:
    """The control word list repeated ``repeats`` times as a generated table."""
    words = control_words(spark, base_dir)
    size = words.select(F.count(F.lit(1))).scalar()
    return cyclic(words, repeats, size)


def source_cyclic_sharded(spark: SparkSession, base_dir: str, shards: int = 4,
                          rounds: int = 3) -> DataFrame:
    """Each of ``shards`` shards emits the word list once per round, prefixed with the shard count."""
    words = control_words(spark, base_dir)
    return cyclic_sharded(words, shards, rounds, F.lit(f"{shards}--->"))


# -- the same jobs in SQL (DuckDB), used to check them ---------------------------

_WORDS_SQL = f"""control_msgs AS ({distinct_messages_sql('control_lines')}),
words AS (SELECT line AS word, CAST(row_number() OVER (ORDER BY line COLLATE C) - 1 AS BIGINT) AS pos
          FROM (SELECT DISTINCT line FROM control_msgs WHERE line <> ''))"""

SOURCE_ELEMENTS_SQL = f"""WITH control_msgs AS ({distinct_messages_sql('control_lines')})
SELECT CAST(row_number() OVER (ORDER BY arrival_ts, shard, msg_offset) - 1 AS BIGINT) AS seq, line AS value
FROM control_msgs"""

SOURCE_SEQUENCE_SQL = """
SELECT range AS value FROM range(1, (SELECT count(*) FROM (SELECT DISTINCT shard, msg_offset FROM reading_lines)) + 1)"""

SOURCE_CYCLIC_SQL = f"""WITH {_WORDS_SQL}
SELECT r.range * (SELECT count(*) FROM words) + pos AS id, word FROM words, range(10) r"""

SOURCE_CYCLIC_SHARDED_SQL = f"""WITH {_WORDS_SQL}
SELECT CAST(s.range AS INTEGER) AS shard, CAST(r.range AS INTEGER) AS round, CAST(pos AS INTEGER) AS pos,
       '4--->' || word AS text
FROM words, range(4) s, range(3) r"""
