"""Removing runs of lines that repeat an earlier place of the corpus, by winnowing.

The hashes of consecutive lines with ``GRAM_WORDS`` words or more form grams.
In every window of lines with ``RUN_WORDS`` words the smallest gram hash is
selected, so two places that share a run of that many words select the same
gram.  Each selected gram is joined with its first place in the corpus.  A later
place may share more with another text than with that first one, so in texts
with repeated grams every shortest run of ``RUN_WORDS`` words is joined with its
own first place, too.  Matches are extended line by line both ways, and the
later run is removed.  Every
removed line equals an earlier one, so one copy of each stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbandit.llm.batches import add_columns
from reelbandit.session import materialize

GRAM_WORDS = 25
RUN_WORDS = 50


def run_ends(words: list[int], least: int) -> list[int]:
    """End of the shortest run from each line that has ``least`` words; 0 where the text ends before."""
    out, end, total = [], 0, 0
    for i in range(len(words)):
        while end < len(words) and total < least:
            total += words[end]
            end += 1
        out.append(end if total >= least else 0)
        total -= words[i]
    return out


def shortest_runs(words: list[int], run_words: int = RUN_WORDS) -> set[tuple[int, int]]:
    """First line and end of the shortest runs of ``run_words`` words from and up to each line.

    Together they cover every longer run without leaving it.
    """
    n = len(words)
    return ({(i, end) for i, end in enumerate(run_ends(words, run_words)) if end and words[i]}
            | {(n - end, n - i) for i, end in enumerate(run_ends(words[::-1], run_words)) if end and words[n - 1 - i]})


def _digest(hashes: list[int]) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(b"".join(h.to_bytes(8, "little") for h in hashes)) >> 1


def select_grams(words: list[int], hashes: list[int], gram_words: int = GRAM_WORDS, run_words: int = RUN_WORDS) -> dict[int, int]:
    """Selected grams as first line -> hash, from the words and the hash of each line."""
    gram_ends, window_ends = run_ends(words, gram_words), run_ends(words, run_words)
    grams = [_digest(hashes[i:end]) if end and words[i] else 0 for i, end in enumerate(gram_ends)]
    selected = {}
    for i, end in enumerate(window_ends):
        if end and words[i]:
            inside = []
            for j in range(i, end):
                if not gram_ends[j] or gram_ends[j] > end:
                    break
                if words[j]:
                    inside.append((grams[j], -j))
            best = -min(inside)[1]
            selected[best] = grams[best]
    return selected


def _line_hashes(text: bytes) -> tuple[list[int], list[int]]:
    """Number of words and hash of each line."""
    import xxhash

    lines = [line.split() for line in text.split(b"\n")]
    return list(map(len, lines)), [xxhash.xxh64_intdigest(b" ".join(words)) for words in lines]


def _line_grams(texts: list[bytes]) -> list:
    all_hashes, all_grams = [], []
    for words, hashes in map(_line_hashes, texts):
        all_hashes.append([h - (1 << 63) for h in hashes])
        all_grams.append([{"gram": g, "line": i} for i, g in select_grams(words, hashes).items()])
    return [all_hashes, all_grams]


def _line_runs(texts: list[bytes]) -> list:
    return [[[{"gram": _digest(hashes[i:end]), "line": i} for i, end in shortest_runs(words)]
             for words, hashes in map(_line_hashes, texts)]]


def remove_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from ``text``, plus their line numbers in ``removed_lines``.

    Runs of ``RUN_WORDS`` words are found always, those from ``GRAM_WORDS`` on
    where a gram of theirs is selected.  White space within lines doesn't
    count.  Texts are ordered by ``doc_id``, nulls last; a text that repeats
    an earlier one completely becomes empty, and a null text stays null.
    """
    rows = materialize(add_columns(docs.withColumn("_row", F.monotonically_increasing_id()), text,
                                   "_lines array<bigint>, _grams array<struct<gram:bigint,line:int>>", _line_grams))
    order = F.struct(F.col(doc_id).isNull().alias("missing"), F.col(doc_id).alias("id"), F.col("_row").alias("row"))

    def repeated(texts: DataFrame) -> DataFrame:
        """Places of the grams that occur more than once, with the first place of each."""
        grams = texts.select(order.alias("at"), F.explode("_grams").alias("g")).select("g.gram", F.struct("at", "g.line").alias("place"))
        first = grams.groupBy("gram").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        return grams.join(first, "gram").select("place", "first")

    grams = materialize(repeated(rows))
    alike = rows.join(grams.select(F.col("place.at.row").alias("_row")).distinct(), "_row", "left_semi").drop("_lines", "_grams")
    runs = repeated(materialize(add_columns(alike, text, "_grams array<struct<gram:bigint,line:int>>", _line_runs).select(
        *dict.fromkeys(["_row", doc_id, "_grams"]))))
    matches = grams.union(runs).where("place <> first").select(
        F.col("place.at.row").alias("row"), F.col("first.at.row").alias("source"),
        F.struct(F.col("place.line").alias("line"), F.col("first.line").alias("source_line")).alias("match"))
    pairs = matches.groupBy("row", "source").agg(F.collect_set("match").alias("matches"))
    lines = rows.select("_row", "_lines")
    extended = (pairs.join(lines.select(F.col("_row").alias("row"), F.col("_lines").alias("lines")), "row")
                .join(lines.select(F.col("_row").alias("source"), F.col("_lines").alias("source_lines")), "source")
                .select("row", "matches", "lines", "source_lines")
                .mapInArrow(_extend, "_row bigint, found array<int>"))
    removed = extended.groupBy("_row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("removed_lines"))
    kept = [c for c in docs.columns if c not in ("removed_lines", "_row")]
    return (rows.select("_row", *kept).join(removed, "_row", "left")
            .withColumn(text, F.when(F.col("removed_lines").isNull(), F.col(text)).otherwise(
                _without_lines(F.split(F.col(text), "\n"), F.col("removed_lines")))).select(*kept, "removed_lines"))


def _without_lines(lines: Column, removed: Column) -> Column:
    """The text of ``lines`` without those at the ascending places ``removed``, from the stretches between them."""
    def stretches(t: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(t["ends"]) - 1), lambda i: F.slice(
            t["lines"], F.get(t["ends"], i - 1) + 2, F.get(t["ends"], i) - F.get(t["ends"], i - 1) - 1))

    # As the element of an array, the split text is computed once instead of once for each stretch.
    whole = F.array(F.struct(lines.alias("lines"), F.concat(F.array(F.lit(-1)), removed, F.array(F.size(lines))).alias("ends")))
    return F.get(F.transform(whole, lambda t: F.array_join(F.flatten(stretches(t)), "\n")), F.lit(0))


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of each row's text that lie in a matching run, extended from its matches both ways."""
    for batch in batches:
        rows, found = [], []
        for i in range(batch.num_rows):
            row, matches, lines, source = (batch.column(c)[i].as_py() for c in range(4))
            hit, walked = set(), set()
            for match in matches:
                a, b = match["line"], match["source_line"]
                if (a, b) in walked:
                    continue
                for step in (1, -1):
                    x, y = (a, b) if step == 1 else (a - 1, b - 1)
                    while 0 <= x < len(lines) and 0 <= y < len(source) and lines[x] == source[y]:
                        hit.add(x)
                        walked.add((x, y))
                        x, y = x + step, y + step
            rows.append(row)
            found.append(sorted(hit))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(found, pa.list_(pa.int32()))], names=["_row", "found"])


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the line runs that repeat an earlier document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
