"""Corpus operators against brute-force versions and round trips, on small rows that hold odd cases."""

import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelbandit.llm import (byte_pairs, license_scan, near_duplicates, packing, personal_data, quality_rules, repeated_lines,
                            text_likelihood, vector_search, web_archive)

SCHEMA = "doc_id long, text string, n_words string, _lines string, start string"
WORDS = "the quick brown fox jumps over a lazy dog and runs far away from all the other animals of this old forest".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + f" end{seed}"


# All texts, addresses and numbers here are made up for the tests.
TEXTS = [
    (1, prose(1, 80)), (2, prose(1, 80)), (3, prose(2, 60) + "\n" + prose(3, 70)), (4, "own words first\n" + prose(3, 70) + "\nlast"),
    (5, None), (6, ""), (7, " \t\n "), (None, "no id here"), (None, None), (8, "mail bob.b@example.org or +1 (555) 123-4567"),
    (8, "mail bob.b@example.org or +1 (555) 123-4567"), (9, "card 4111 1111 1111 1111, host 10.0.0.300 and 10.0.0.30 \U0001f600 a@b.c_x@d.e"),
    (10, "MIT License. Released under the GNU General  Public License, not CC BY"), (11, "x" * 5000), (12, prose(5, 5000)),
    (13, "a b c d e f a b c d e g"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept", None, "x") for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_near_duplicates_equal_all_pairs(docs, empty):
    got = near_duplicates.group_near_duplicates(near_duplicates.add_fingerprints(docs)).collect()
    assert len(got) == len(TEXTS) and "start" in docs.columns
    prints = [int(r.fingerprint, 16) for r in got]
    for a, x in zip(got, prints):
        reached, group = {x}, set()
        while reached != group:
            group = set(reached)
            reached |= {y for y in prints for z in group if (y ^ z).bit_count() <= 4}
        ids = [b.doc_id for b, y in zip(got, prints) if y in group and b.doc_id is not None]
        assert a.component_id == min(ids, default=None)
        assert sum(b.is_first for b, y in zip(got, prints) if y in group) == 1
    assert near_duplicates.group_near_duplicates(near_duplicates.add_fingerprints(empty)).count() == 0


def test_large_buckets_keep_all_links(spark):
    rng = np.random.default_rng(0)
    base = [int(x) for x in rng.integers(0, 2**62, 20)]
    prints = sorted({b ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 62, (30, 2))})
    table = spark.createDataFrame([(p,) for p in prints], "simhash long")

    def groups(links):
        parent = {p: p for p in prints}
        find = lambda x: x if parent[x] == x else find(parent[x])
        for a, b in links:
            parent[find(a)] = find(b)
        return Counter(Counter(find(p) for p in prints).values())

    want = groups([(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 4])
    assert groups(map(tuple, near_duplicates.near_links(table, bucket_rows=5).collect())) == want


def test_personal_data_spans(docs, empty):
    found = personal_data.find_personal_data(docs)
    spans = {r.doc_id: r.s for r in found.select("doc_id", personal_data.span_list(personal_data.KINDS).alias("s")).collect()}
    text = dict(TEXTS)[9]
    at = lambda kind, value: f"{kind}:{text.index(value)}:{text.index(value) + len(value)}"
    assert spans[9] == ",".join([at("email", "a@b.c"), at("email", "_x@d.e"), at("ip", "10.0.0.30 ")[:-2] + str(text.index("10.0.0.30 ") + 9),
                                 at("card", "4111 1111 1111 1111")])
    assert spans[8].count("email") == spans[8].count("phone") == 1 and spans[5] == spans[1] == ""
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(found).collect()}
    assert masked[8] == "mail <email> or <phone>" and masked[1] == dict(TEXTS)[1] and masked[5] is None
    assert personal_data.find_personal_data(empty).count() == 0


def test_context_reveals_unseen_identifiers(spark):
    seeds = [(i, f"please contact user id{i}@example.org today") for i in range(20)]
    table = spark.createDataFrame([*seeds, (99, "please contact user handle_77 today"), (100, "room number 12 is free")], "doc_id long, text string")
    found = {r.doc_id: r.identifier for r in personal_data.find_personal_data(table).collect()}
    assert [(s.start, s.end) for s in found[99]] == [(20, 29)] and not found[100] and not found[0]


def test_quality_measures_equal_plain_counts(docs, empty):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + j for i in range(len(words) - 4) for j in range(5) if windows[tuple(words[i:i + 5])] > 1}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert rows(quality_rules.measure_texts(docs), *columns) == sorted((plain(t) for _, t in TEXTS), key=str)
    assert quality_rules.measure_texts(empty).where(quality_rules.passes()).count() == 0


def test_repeated_lines_keep_one_copy(docs, empty):
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect() if r.doc_id}
    assert got[1] == dict(TEXTS)[1] and got[2] == "" and got[3] == dict(TEXTS)[3] and got[4] == "own words first\nlast"
    assert got[5] is None and got[12] == dict(TEXTS)[12]
    assert repeated_lines.remove_repeated_lines(empty).count() == 0


def test_repeated_lines_follow_the_longest_source(spark):
    texts = []
    for i in range(20):
        lines = [f"{prose(1000 * i + j, 9)} {i}" for j in range(9)]  # eleven words each
        texts += [(i, "\n".join(lines[:7])), (100 + i, "\n".join(lines)), (200 + i, "own\n" + "\n".join(lines) + "\nlast")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(table).collect()}
    for i in range(20):
        assert got[i] == dict(texts)[i] and got[100 + i] == "\n".join(dict(texts)[100 + i].split("\n")[7:]) and got[200 + i] == "own\nlast"


def test_license_phrases_equal_plain_search(docs, empty):
    got = license_scan.scan_licenses(docs)
    for r in got.collect():
        words = [w.decode() for w in license_scan.split_words((r.text or "").encode())]
        want = sorted((i, i + len(p), label) for label, phrase in license_scan.PHRASES for p in [phrase.split()]
                      for i in range(len(words)) if words[i:i + len(p)] == p)
        assert r.n_words == len(words) and [tuple(s)[:3] for s in r.license_spans if s.exact] == want
    assert license_scan.scan_licenses(empty).count() == 0


def test_edited_notice_is_found(spark):
    notice = license_scan.NOTICES[0][1].replace("free of charge", "entirely free of any charge")
    table = spark.createDataFrame([(1, "intro words " + notice + " more"), (2, "permission to copy")], "doc_id long, text string")
    spans = {r.doc_id: [s.label for s in r.license_spans] for r in license_scan.scan_licenses(table).collect()}
    assert spans == {1: ["mit-notice"], 2: []}


def test_packing_places_every_id_once(docs, empty, ranks_file, tokenizer):
    got = packing.pack(packing.tokenize(docs, ranks_file)).toPandas()
    texts = Counter(tuple(tokenizer(t)) + (packing.END_OF_DOCUMENT,) for _, t in TEXTS)
    ends = got[got.start + got.length == got.doc_tokens]
    assert len(ends) == len(TEXTS) and got.length.sum() == sum(len(t) * n for t, n in texts.items())
    whole = [tuple(i) for i in got[got.length == got.doc_tokens].ids]
    assert Counter(whole) == Counter({t: n for t, n in texts.items() if len(t) <= packing.SEQUENCE_TOKENS})
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= packing.SEQUENCE_TOKENS
    assert packing.pack(packing.tokenize(empty, ranks_file)).count() == 0


def test_pack_plan_uses_each_place_once():
    rng = np.random.default_rng(1)
    for _ in range(20):
        histogram = {int(k): int(v) for k, v in zip(rng.integers(1, 101, 30), rng.integers(1, 50, 30))}
        packs = {}
        for length, first, last, sequence, offset in packing.plan_packs(histogram, 100):
            for i in range(last - first + 1):
                packs.setdefault(sequence + i, []).append((offset, length))
            histogram[length] -= last - first + 1
        assert not any(histogram.values())
        for pieces in packs.values():
            pieces.sort()
            assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and pieces[0][0] == 0 and sum(pieces[-1]) <= 100


def test_byte_pairs_equal_the_tokenizer(docs, empty, ranks_file, tokenizer):
    got = byte_pairs.encode(docs, ranks_file).withColumn("decoded", byte_pairs.decode(F.col("token_ids"), ranks_file)).collect()
    assert sorted((r.token_ids, bytes(r.decoded)) for r in got) == sorted((tokenizer(t), (t or "").encode()) for _, t in TEXTS)
    assert byte_pairs.encode(empty, ranks_file).count() == 0


def test_merges_of_random_bytes_equal_a_plain_search(ranks_file):
    ranks = packing.read_ranks(ranks_file)
    random = np.random.default_rng(5)
    for alphabet in (b"aeinst", b"ab ", bytes(range(256))):
        for _ in range(200):
            word = bytes(random.choice(list(alphabet), random.integers(1, 40)).tolist())
            pieces = [word[i:i + 1] for i in range(len(word))]
            while True:
                pairs = [(ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(pieces, pieces[1:]))]
                rank, i = min(pairs, default=(len(ranks), 0))
                if rank == len(ranks):
                    break
                pieces[i:i + 2] = [pieces[i] + pieces[i + 1]]
            assert byte_pairs.merge_pairs(word, ranks) == ([ranks[word]] if word in ranks else [ranks[p] for p in pieces])


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://www.example.org/a?b#c", "<p>one</p>"), (1, "http://www.example.org/b", "<p>one</p>"), (2, None, None), (4, "no url", ""),
             (5, "https://example.org/é x", "é\r\n\r\nContent-Length: 7")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("key", F.lit("x"))
    captures = web_archive.write_archives(table, f"{tmp_path}/a")
    index = web_archive.build_index(captures, f"{tmp_path}/i", block_captures=2)
    got = {r.page_id: r for r in web_archive.read_captures(index, captures, f"{tmp_path}/i", f"{tmp_path}/a").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), 5: ("response", None)}
    for i, _, html in pages:
        assert got[i].payload_bytes == len((html or "").encode())
        assert got[i].payload is None or bytes(got[i].payload) == (html or "").encode()
    none = web_archive.write_archives(table.limit(0), f"{tmp_path}/e")
    assert web_archive.read_captures(web_archive.build_index(none, f"{tmp_path}/f"), none, f"{tmp_path}/f", f"{tmp_path}/e").count() == 0


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6000, 16)) + 3 * rng.normal(size=(12, 16))[rng.integers(0, 12, 6000)]
    x[100:200] = x[100]
    odd = [(7000, None), (7001, [0.0] * 16), (7002, [float("nan")] * 16), (7003, [None] * 16)]
    table = vector_search.usable_vectors(spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<double>"))
    got = vector_search.nearest_vectors(table, table.where("id % 50 = 0")).toPandas()
    found = 0
    for q, part in got.groupby("query_id"):
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(6000), -scores.round(9))) if i != q][:20]
        found += len(set(order) & set(part.vec_id))
        assert np.allclose(part.sort_values("rank").score, scores[part.sort_values("rank").vec_id]) and len(part) == 20
    assert found >= 0.9 * 20 * 120
    assert vector_search.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_nearest_vectors_recall_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "list_count", lambda n: 1024, raising=False)
    x = np.random.default_rng(4).normal(size=(40_000, 48))
    table = spark.createDataFrame(pd.DataFrame({"id": np.arange(len(x)), "vector": list(x)}), "id long, vector array<double>")
    got = vector_search.nearest_vectors(table, table.where("id % 200 = 0")).toPandas()
    found = sum(len(set(np.argsort(-(x @ x[q]))[:21]) - {q} & set(part.vec_id)) for q, part in got.groupby("query_id"))
    assert found >= 0.9 * 20 * 200


def test_likelihood_prefers_held_out_order(spark, docs, empty):
    sentence = "the cat sat on a mat while it ate some fish".split()
    texts = [" ".join(sentence[i % 11:] + sentence[:i % 11]) for i in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = text_likelihood.frequent_words(table)
    network, losses = text_likelihood.train(text_likelihood.count_windows(table, classes), classes)
    assert losses[-1] < 0.5 * losses[0]
    held_out = spark.createDataFrame([(1, "it ate some fish the cat sat"), (2, "fish it sat the some ate cat"), (3, None)], "doc_id long, text string")
    score = {r.doc_id: r.log_likelihood for r in text_likelihood.score_texts(held_out, network).collect()}
    assert score[1] > score[2] + 5 and score[3] == 0
    assert text_likelihood.score_texts(docs, network).count() == len(TEXTS) and text_likelihood.score_texts(empty, network).count() == 0
    assert not text_likelihood.train(text_likelihood.count_windows(empty, classes), classes)[1]


def test_likelihood_prefers_known_words(spark):
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefghij"), 7)) for _ in range(2000)]  # words and texts are made up for the test
    table = spark.createDataFrame([(i, " ".join(rng.choice(words, 100))) for i in range(200)], "doc_id long, text string")
    classes = text_likelihood.frequent_words(table)
    network, _ = text_likelihood.train(text_likelihood.count_windows(table, classes), classes, passes=2)
    prose = [w for w in rng.choice(words, 60) if w.encode() not in classes]
    texts = [(1, " ".join(prose)), (2, " ".join("zzzzz" + w[-2:] for w in prose))]
    score = {r.doc_id: r.log_likelihood for r in text_likelihood.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), network).collect()}
    counts = Counter(w for r in table.collect() for w in r.text.split())
    assert np.isclose(score[1] - score[2], sum(np.log1p(counts[w] / text_likelihood.UNSEEN_COUNT) for w in prose)) and score[1] > score[2] + 60


def test_pipeline_stages_take_effect(spark, tmp_path):
    table = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in TEXTS], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert {1, 3, 4} <= set(packed.doc_id.dropna()) and not {5, 6, 7} & set(packed.doc_id.dropna())
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns


def test_pipeline_leaves_other_columns_alone(spark, tmp_path):
    names = ["n_words", "n_symbols", "_words", "_row", "email", "identifier", "ip", "card", "phone", "is_first", "fingerprint", "gram", "Text 2", "column 3"]
    table = spark.createDataFrame([(i, t, *(f"{i} {c}" for c in names)) for i, t in TEXTS], ", ".join(f"`{c}` string" for c in ["doc_id", "text", *names]))
    docs = table.withColumn("doc_id", F.col("doc_id").cast("long"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == table.columns, name
    kept = docs.collect()
    assert {1, 3, 4} <= {r.doc_id for r in kept} and all(r[c] == f"{r.doc_id} {c}" for r in kept for c in names)
