"""Document quality rules, compiled from a threshold table into one projection.

Every measure is a Spark SQL expression over the whole text, so filtering a corpus is a
single scan without a shuffle and without user functions. ``RULES`` is the threshold table:
each row names a measure, with the lowest and highest value that a kept document may have.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_repeat_words", "n_stop_words", "n_lines", "n_dup_lines", "n_symbols")

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are as with be by this from at a "
    "der die das und in den von zu mit sich des auf für ist im nicht ein eine als auch "
    "le la les de des et un une du en que qui dans pour est par sur au pas avec "
    "el los las y del se por con no su para es al lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep documents whose ``measure`` lies between ``least`` and ``most``; None is no limit."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", least=10),
    Rule("mean_word_length", least=2, most=15),
    Rule("symbol_word_ratio", most=0.5),
    Rule("stop_word_ratio", least=0.02),
    Rule("duplicate_line_ratio", most=0.3),
    Rule("repeated_word_ratio", most=0.2),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that occurs at least twice in the text.

    Windows are compared by 64-bit hashes. Most texts repeat none, which a distinct count tells; the
    others sort their windows with their places, and mark those that equal a neighbour.
    """

    def hashes(w: Column) -> Column:
        shifted = [F.slice(w, F.lit(i + 1), F.size(w) - (REPEAT_WINDOW - 1)).alias(f"w{i}") for i in range(REPEAT_WINDOW)]
        return F.transform(F.arrays_zip(*shifted), lambda x: F.xxhash64(*[x[f"w{i}"] for i in range(REPEAT_WINDOW)]))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        equal = let(placed, lambda s: F.zip_with(s, F.slice(s, F.lit(2), F.size(s)), lambda x, y: F.when(x["h"] == y["h"], F.array(x["i"], y["i"]))))
        starts = F.sort_array(F.array_distinct(F.flatten(F.array_compact(equal))))
        # a window adds its words up to the start of the next one
        added = let(starts, lambda s: F.zip_with(s, F.slice(s, F.lit(2), F.size(s)), lambda x, y: F.least(y - x, F.lit(REPEAT_WINDOW))))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    return F.when(F.size(words) <= REPEAT_WINDOW, 0).otherwise(
        let(hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def _counts(text: Column) -> Column:
    """A struct of the counts that the measures build on."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    stop_words = {*STOP_WORDS, *map(str.capitalize, STOP_WORDS)}  # cheaper than lower-casing every word
    return let(F.struct(
        let(_words(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(*stop_words))).cast("long").alias("n_stop_words"))).alias("words"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols")),
        lambda c: F.struct(
            *[c["words"][x].alias(x) for x in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")],
            *[c["lines"][x].alias(x) for x in ("n_lines", "n_dup_lines")], c["n_symbols"].alias("n_symbols")))


def _measures(c: Column) -> dict[str, Column]:
    """What rules can name; a ratio over nothing is null and breaks no rule."""
    return {
        "n_words": c["n_words"],
        "mean_word_length": F.try_divide(c["word_chars"], c["n_words"]),
        "symbol_word_ratio": F.try_divide(c["n_symbols"], c["n_words"]),
        "stop_word_ratio": F.try_divide(c["n_stop_words"], c["n_words"]),
        "duplicate_line_ratio": F.try_divide(c["n_dup_lines"], c["n_lines"]),
        "repeated_word_ratio": F.try_divide(c["n_repeat_words"], c["n_words"]),
    }


def quality(text: str | Column = "text", rules: Sequence[Rule] = RULES) -> Column:
    """A struct of the counts of a text, ``kept`` and ``broken``, the measures whose rules it breaks.

    Words are separated by ASCII white space. Null and empty texts have no words.
    """
    def judged(c: Column) -> Column:
        found = _measures(c)
        broken = [F.when((found[r.measure] < r.least if r.least is not None else F.lit(False))
                         | (found[r.measure] > r.most if r.most is not None else F.lit(False)), r.measure) for r in rules]
        return F.struct(*[c[x].alias(x) for x in COUNTS], F.array_compact(F.array(*broken, F.lit(None).cast("string"))).alias("broken"))

    return let(let(_counts(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))), judged),
               lambda q: F.struct(*[q[x].alias(x) for x in (*COUNTS, "broken")], (F.size(q["broken"]) == 0).alias("kept")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every document; ``base_failed`` marks very short and very repetitive ones."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    q = F.col("q")
    failed = (q["n_words"] < 10) | (100 * q["n_repeat_words"] > 20 * q["n_words"])
    return docs.select("doc_id", quality().alias("q")).select(
        "doc_id", *[q[x].alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), (~failed & q["kept"]).alias("kept"), q["broken"].alias("broken"))
