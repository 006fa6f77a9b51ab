r"""Quality rules: a table of thresholds compiled into one projection of text measures.

The measures are lengths and ratios of symbols, stop words, repeated lines and
repeated phrases.  They and the verdict are column expressions; no Python runs
on the executors.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 5
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "it", "was", "for", "on", "are", "as", "with", "be", "by", "this", "a",
    "der", "die", "das", "und", "ist", "von", "den", "mit", "zu", "ein", "eine", "auf", "für", "im", "des", "dem",
    "le", "la", "les", "et", "est", "un", "une", "que", "qui", "dans", "pour", "sur", "du", "de", "par", "en",
    "el", "los", "las", "y", "es", "una", "por", "con", "para", "del", "se", "no", "al", "lo",
]
# A document is kept when every measure lies within its bounds (None: open).
RULES = [
    # measure, least, most
    ("n_words", 10, None),
    ("mean_word_chars", 1.5, 20.0),
    ("symbol_ratio", None, 0.3),
    ("stop_word_ratio", 0.005, None),
    ("repeated_line_ratio", None, 0.5),
    ("repeated_word_ratio", None, 0.2),
]


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus the counts and ratios that rules refer to; a null text has no words.

    Words are runs of other characters than ASCII white space.  ``n_dup_lines``
    counts lines with a word that equal an earlier line, ``n_repeat_words`` the
    words in five-word windows that the text holds more than once.  Columns of
    ``docs`` with these names are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumns({
        "_words": F.array_remove(F.split(content, r"[\x20\x09-\x0D]+"), ""),
        "_lines": lines,
        "n_symbols": F.regexp_count(content, F.lit(SYMBOL)).cast("long"),
    })
    hashed = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "_windows": F.when(F.size("_words") > WINDOW_WORDS, F.transform(
            F.sequence(F.lit(0), F.size("_words") - WINDOW_WORDS),
            lambda i: F.xxhash64(*[F.get("_words", i + j) for j in range(WINDOW_WORDS)]))),
        "_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })
    counted = hashed.withColumn("n_repeat_words", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"), _covered_words(F.col("_windows"))).otherwise(0).cast("long"))
    per_word = lambda n: F.when(F.col("n_words") > 0, n / F.col("n_words")).otherwise(0.0)
    return counted.withColumns({
        "mean_word_chars": per_word(F.col("word_chars")),
        "symbol_ratio": F.when(F.col("word_chars") > 0, F.col("n_symbols") / F.col("word_chars")).otherwise(0.0),
        "stop_word_ratio": per_word(F.col("_stop_words")),
        "repeated_line_ratio": F.when(F.size("_lines") > 0, F.col("n_dup_lines") / F.size("_lines")).otherwise(0.0),
        "repeated_word_ratio": per_word(F.col("n_repeat_words")),
    }).drop("_words", "_lines", "_windows", "_stop_words")


def _covered_words(windows: Column) -> Column:
    """Number of words in windows whose hash occurs more than once."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(rows: Column) -> Column:
        # Equal hashes are neighbours after sorting; try_element_at gives null beyond the end.
        same = lambda row, j: F.coalesce(F.get(rows, j)["h"] == row["h"], F.lit(False))
        return F.filter(rows, lambda row, i: same(row, i - 1) | same(row, i + 1))

    starts = F.transform(F.array(placed), lambda rows: F.array_sort(F.transform(repeated(rows), lambda r: r["i"])))[0]
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")), lambda acc, i: F.struct(
        (acc["n"] + F.least(F.lit(WINDOW_WORDS), i - acc["last"])).alias("n"), i.alias("last")), lambda acc: acc["n"])
    return covered


def passes(rules: list[tuple[str, float | None, float | None]] = RULES) -> Column:
    """The rule table as one condition on the measures."""
    bounds = [F.col(name) >= least for name, least, _ in rules if least is not None]
    bounds += [F.col(name) <= most for name, _, most in rules if most is not None]
    return reduce(and_, bounds, F.lit(True))


def keep_passing(docs: DataFrame, text: str = "text", rules: list[tuple[str, float | None, float | None]] = RULES) -> DataFrame:
    """Rows of ``docs`` whose text passes ``rules``."""
    # The row number keeps the optimizer from moving the filter below the measures, where it would repeat them for every rule.
    measured = measure_texts(docs, text).withColumn("_row", F.monotonically_increasing_id())
    return measured.where(passes(rules) & (F.col("_row") >= 0)).select(*[measured[c] for c in docs.columns])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measure_texts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & passes()).alias("kept"), "symbol_ratio", "stop_word_ratio", "repeated_line_ratio")
