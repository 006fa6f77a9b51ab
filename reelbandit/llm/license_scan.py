r"""License phrases and notices in texts, found by votes on alignment diagonals.

Every word pair of every text is hashed and joined with the word pairs of the
templates.  A hit at text word ``i`` and template word ``j`` votes for diagonal
``i - j``.  Diagonals that differ by a few inserted or missing words are merged
into one span, which is then checked: a phrase must stand complete, a notice by
a share of its word pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbandit.llm.batches import add_columns

GRAM_WORDS = 2
MAX_SHIFT = 3
MIN_SHARE = 0.7
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
# Opening words of common notices.
NOTICES = [
    ("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                   "associated documentation files"),
    ("apache-notice", "licensed under the apache license version 2 0"),
    ("bsd-notice", "redistribution and use in source and binary forms with or without modification are permitted "
                   "provided that the following conditions are met"),
    ("gpl-notice", "this work is licensed under the gnu general public license version 3"),
    ("cc-by-nc-notice", "licensed under cc by nc 4 0"),
    ("all-rights-reserved", "all rights reserved"),
]
_MIX = np.uint64(0x9E3779B97F4A7C15)
# ASCII letters and digits and all bytes of other characters make up words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


def gram_hashes(words: list[bytes]) -> np.ndarray:
    """Rolling hash of every ``GRAM_WORDS`` consecutive words."""
    import xxhash

    n = len(words) - GRAM_WORDS + 1
    if n < 1:
        return np.empty(0, np.int64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    rolled = each[:n].copy()
    for j in range(1, GRAM_WORDS):
        rolled = rolled * _MIX + each[j:j + n]
    return rolled.view(np.int64)


def _hash_texts(texts: list[bytes]) -> list[pa.Array]:
    hashes = [gram_hashes(split_words(t)) for t in texts]
    cuts = np.concatenate(([0], np.cumsum([len(h) for h in hashes])))
    return [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.concatenate(hashes)))]


def scan_licenses(docs: DataFrame, text: str = "text", phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES, min_share: float = MIN_SHARE) -> DataFrame:
    """``docs`` plus ``n_words`` and ``license_spans``, an array of start, end, label, exact and share.

    Starts and ends count words from 0, ends exclusive.  A null or empty text
    has no span.  Templates need two words at least; there are few of them, so
    their word pairs are sent to all tasks.  Columns of ``docs`` with the new
    names are replaced.
    """
    spark = docs.sparkSession
    rows = []
    for exact, group in ((True, phrases), (False, notices)):
        for label, phrase in group:
            words = split_words(phrase.encode())
            rows += [(int(h), label, exact, len(words), j) for j, h in enumerate(gram_hashes(words))]
    templates = F.broadcast(spark.createDataFrame(rows, "gram long, label string, exact boolean, words int, at int"))
    content = F.coalesce(F.col(text), F.lit(""))
    # Equal texts have equal spans, so a digest of the text leads back to the rows.
    keyed = docs.withColumn("_digest", F.md5(content))
    hits = (add_columns(keyed.select("_digest", text), text, "grams array<bigint>", _hash_texts)
            .select("_digest", F.posexplode("grams").alias("word", "gram")).join(templates, "gram")
            .select("_digest", "label", "exact", "words", "word", "at").distinct())
    spans = _spans(hits, min_share).groupBy("_digest").agg(F.array_sort(F.collect_list("span")).alias("license_spans"))
    between = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    counted = keyed.drop("license_spans").withColumn(
        "n_words", F.size(F.array_remove(F.split(content, between), "")).cast("long"))
    none = F.array().cast(spans.schema["license_spans"].dataType)
    return counted.join(spans, "_digest", "left").withColumn("license_spans", F.coalesce("license_spans", none)).drop("_digest")


def _spans(hits: DataFrame, min_share: float) -> DataFrame:
    """Checked spans from single hits: votes by diagonal, neighbouring diagonals merged for notices."""
    template = ["_digest", "label", "exact", "words"]
    diagonals = hits.groupBy(*template, (F.col("word") - F.col("at")).alias("diagonal")).agg(
        F.min("word").alias("start"), F.max("word").alias("last"), F.collect_list("at").alias("ats"))
    order = Window.partitionBy(*template).orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(order)
    fresh = F.when(F.col("exact") | gap.isNull() | (gap > MAX_SHIFT), 1).otherwise(0)
    merged = (diagonals.withColumn("fresh", fresh).withColumn("run", F.sum("fresh").over(order))
              .groupBy(*template, "run").agg(F.min("start").alias("start"), F.max("last").alias("last"),
                                             F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("votes")))
    share = F.col("votes") / (F.col("words") - (GRAM_WORDS - 1))
    return merged.where(F.when(F.col("exact"), share == 1.0).otherwise(share >= min_share)).select("_digest", F.struct(
        "start", (F.col("last") + GRAM_WORDS).alias("end"), "label", "exact", share.alias("share")).alias("span"))


def licenses_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("license_spans")
    base = F.filter(spans, lambda s: s["exact"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["start"].cast("long"))
    return scan_licenses(docs).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(spans).alias("labels"),
        F.coalesce(F.array_max(F.transform(spans, lambda s: s["share"])), F.lit(0.0)).alias("score"))
