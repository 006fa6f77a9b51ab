"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
stage before kept.  Its result must be written as Parquet and read again before the
next stage starts, which then deletes the intermediate tables of the one before.
So a lost executor repeats one stage at most, and disk use doesn't add up.
"""

from __future__ import annotations

import os
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbandit.llm.near_duplicates import add_fingerprints, group_near_duplicates
from reelbandit.llm.packing import pack, tokenize
from reelbandit.llm.personal_data import find_personal_data, mask_personal_data
from reelbandit.llm.quality_rules import keep_passing
from reelbandit.llm.repeated_lines import remove_repeated_lines
from reelbandit.session import drop_stored, materialize, stored_tables

_leftover: list[str] = []


def _run_beside(function, spark: SparkSession, docs: DataFrame, sf_dir: str, changes_text: bool) -> DataFrame:
    """``function`` on ``docs`` with neutral names for all columns but ``doc_id`` and ``text``, so that none can clash with its own.

    The result has the names back if it still holds these columns.  Where ``function`` changes texts, ``n_chars`` follows.
    """
    names = {c: c if c in ("doc_id", "text") else f"column {i}" for i, c in enumerate(docs.columns)}
    result = function(spark, docs.toDF(*names.values()), sf_dir)
    if not set(names.values()) <= set(result.columns):
        return result
    result = result.select(*[F.col(neutral).alias(c) for c, neutral in names.items()])
    if changes_text and "n_chars" in names:
        result = result.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return result


def _stage(changes_text: bool = False):
    """Free the disk space of the stage before, unless ``docs`` still reads its intermediate tables."""
    def decorate(function):
        @wraps(function)
        def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
            read = {file.rsplit("/", 1)[0].rsplit("/", 1)[-1] for file in docs.inputFiles()} if _leftover else set()
            drop_stored(spark, [path for path in _leftover if path.rsplit("/", 1)[-1] not in read])
            before = set(stored_tables())
            result = _run_beside(function, spark, docs, sf_dir, changes_text)
            _leftover[:] = [path for path in stored_tables() if path not in before]
            return result

        return run_stage

    return decorate


@_stage()
def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_passing(docs)


@_stage(changes_text=True)
def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line runs that an earlier document holds."""
    return remove_repeated_lines(docs)


@_stage()
def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return group_near_duplicates(add_fingerprints(docs)).where("is_first")


@_stage(changes_text=True)
def mask_personal_details(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return mask_personal_data(find_personal_data(docs))


@_stage()
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the tokenised documents with their places in the training sequences."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(tokenize(docs.select("doc_id", "text"), ranks_file).drop("text"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", cut_repeated_lines),
    ("near dedup", keep_first_of_near_duplicates),
    ("personal data", mask_personal_details),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
