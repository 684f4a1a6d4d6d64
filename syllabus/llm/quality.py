"""Quality rules: a table of thresholds compiled into one projection.

Each document's words, symbols and lines are counted with Spark's own expressions,
and each row of the threshold table becomes one comparison on a ratio of these
counts. Nothing is shuffled, and no user function runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?'\"()"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")
#: Words in a window of the count of repeated words.
WINDOW_WORDS = 3

#: Frequent short words of English, French, German and Spanish.
STOP_WORDS = tuple(
    "a and are as at be by for from in is it of on that the this to was with "
    "au avec dans de des du en est et la le les par pas pour que qui sur un une "
    "als auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "al con del el es las los no para por se su y".split()
)

#: (rule, measure, least, most): a document fails a rule if the measure is outside the
#: bounds; None leaves a side open. Measures are those of ``_measures``.
BASE_RULES = (
    ("too_few_words", "n_words", 50, None),
    ("repeated_words", "repeated_word_percent", None, 50),
)
RULES = (
    ("word_length", "mean_word_length", 2, 15),
    ("symbols", "symbols_per_word", None, 0.1),
    ("repeated_lines", "duplicate_line_share", None, 0.5),
    ("no_stop_words", "stop_word_share", 0.05, None),
)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column) -> Column:
    """How many of an array's words lie in a window of three that occurs at least twice in it.

    Windows are compared by a 64-bit hash: sorted by it, equal ones are neighbours.
    """

    def count(words: Column) -> Column:
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))
        rest = range(1, WINDOW_WORDS)
        windows = F.transform(starts, lambda word, at: F.struct(F.xxhash64(word, *[F.get(words, at + i) for i in rest]).alias("window"), at.alias("at")))
        repeated = _bind(
            F.sort_array(windows),
            lambda ordered: F.filter(
                ordered,
                lambda own, i: F.coalesce(F.get(ordered, i - 1)["window"] == own["window"], F.lit(False))
                | F.coalesce(F.get(ordered, i + 1)["window"] == own["window"], F.lit(False)),
            ),
        )
        # Going through the starts in order, each adds the words that the one before doesn't cover.
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda window: window["at"])),
            F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW_WORDS).alias("last")),
            lambda so_far, at: F.struct((so_far["words"] + F.least(F.lit(WINDOW_WORDS), at - so_far["last"])).alias("words"), at.alias("last")),
            lambda total: total["words"],
        )

    return _bind(words, count)


def _word_counts(words: Column) -> Column:
    stop_words = F.filter(words, lambda word: F.btrim(F.lower(word), F.lit(PUNCTUATION)).isin(*STOP_WORDS))
    return F.struct(F.size(words).alias("n_words"), repeated_words(words).alias("n_repeat_words"), F.size(stop_words).alias("n_stop_words"))


def _with_counts(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = _without(text, SPACES)
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACES) != "")
    counted = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.char_length(bare).alias("word_chars"),
        (F.char_length(bare) - F.char_length(_without(bare, SYMBOLS))).alias("n_symbols"),
        _bind(lines, lambda own: F.struct(F.size(own).alias("n_lines"), (F.size(own) - F.size(F.array_distinct(own))).alias("n_dup_lines"))).alias("of_lines"),
        _bind(words, _word_counts).alias("of_words"),
    ).select("*", "of_lines.*", "of_words.*")
    return counted.select("doc_id", *[F.col(name).cast("long").alias(name) for name in COUNTS])


def _measures() -> dict[str, Column]:
    """What a rule can test, as ratios of the counts; null where the text has no words."""
    words, lines = F.col("n_words"), F.col("n_lines")
    return {
        "n_words": words,
        "repeated_word_percent": F.try_divide(100 * F.col("n_repeat_words"), words),
        "mean_word_length": F.try_divide("word_chars", words),
        "symbols_per_word": F.try_divide("n_symbols", words),
        "duplicate_line_share": F.try_divide("n_dup_lines", lines),
        "stop_word_share": F.try_divide("n_stop_words", words),
    }


def _failed(rules: tuple) -> Column:
    """Names of the rules that a row fails."""
    measures = _measures()
    checks = []
    for rule, measure, least, most in rules:
        outside = F.lit(False)
        if least is not None:
            outside |= measures[measure] < least
        if most is not None:
            outside |= measures[measure] > most
        checks.append(F.when(outside, F.lit(rule)))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def judge_quality(docs: DataFrame, rules: tuple = RULES, base_rules: tuple = BASE_RULES) -> DataFrame:
    """Counts of each document's text and the rules that it fails.

    ``docs`` has ``doc_id`` and ``text``; other columns are dropped, and repeated rows
    stay repeated. Words are runs of characters other than space and U+0009 to
    U+000D; a null text has none and fails as too short. Returns ``doc_id``, the
    counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``,
    ``n_repeat_words`` and ``n_stop_words``, ``base_failed`` and ``failed`` (names of
    failed base rules and of other failed rules), and ``kept`` (both are empty).
    """
    judged = _with_counts(docs).withColumn("base_failed", _failed(base_rules)).withColumn("failed", _failed(rules))
    return judged.withColumn("kept", (F.size("base_failed") == 0) & (F.size("failed") == 0))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, (F.size("base_failed") > 0).alias("base_failed"), "kept")
