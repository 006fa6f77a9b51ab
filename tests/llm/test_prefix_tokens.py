"""Encoding by prefixes against the tokenizers library."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from reelbandit.llm import prefix_tokens

# Texts are made up for the tests.
TEXTS = [
    None, "", " ", "Plain words, don't they're 12345!", "  two  spaces \n\n\tand more \r\n", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "é́ ñandú Größe 東京都 \U0001f600\U0001f600",
    "before<|endoftext|> after<|endoftext|><|endoftext|>", "<|endoftext", "\U00010940 letters of a new block ՘࢏1", "x" * 20_000, "word " * 20_000, "\x00\x1c\x85﻿�",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def test_ids_and_text_equal_the_library(spark, path, library, tmp_path):
    docs = spark.createDataFrame([(i, t, [7]) for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string, token_ids array<int>")
    encoded = prefix_tokens.encode(docs, path)
    assert encoded.columns == ["doc_id", "token_ids"]
    got = encoded.withColumn("decoded", prefix_tokens.decode(F.col("token_ids"), path)).collect()
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    assert len(got) == 2 * len(TEXTS)
    for r in got:
        assert r.token_ids == want[r.doc_id] and r.decoded == library.decode(want[r.doc_id], skip_special_tokens=False) == (TEXTS[r.doc_id] or "")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    rows = {tuple(r) for r in prefix_tokens.documents_encoded_by_prefix(spark, str(tmp_path), path).collect()}
    assert rows == {(i, len(ids), digest(",".join(map(str, ids))), digest(TEXTS[i] or "")) for i, ids in want.items()}
    assert prefix_tokens.encode(docs.limit(0), path).count() == 0


def test_part_of_a_character_is_replaced(spark, path, library):
    ids = library.encode("\U0001f600 東", add_special_tokens=False).ids[1:]
    table = spark.createDataFrame([(ids,), (None,)], "ids array<int>")
    assert [r[0] for r in table.select(prefix_tokens.decode(F.col("ids"), path)).collect()] == [library.decode(ids, skip_special_tokens=False), None]


def test_random_words_equal_the_library(path, library):
    rng, vocabulary = random.Random(3), prefix_tokens.vocabulary(path)
    for alphabet in ("aeinst", "a", "ab ", "= -", "\n \t", "".join(map(chr, range(0x250))), "".join(map(chr, range(0x4E00, 0x4F00)))):
        for _ in range(1000):
            text = "".join(rng.choices(alphabet, k=rng.randrange(60)))
            assert memoryview(vocabulary.encode(text)).cast("i").tolist() == library.encode(text, add_special_tokens=False).ids
