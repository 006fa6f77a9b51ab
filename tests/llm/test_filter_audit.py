"""What filters remove, against applying every order to small documents one by one."""

import re
from fractions import Fraction
from itertools import permutations
from math import factorial

from reelbandit.llm import filter_audit

# Texts are made up for the tests.
LONG = " ".join(f"word{i}" for i in range(210))
DOCS = [
    (4, LONG, "a"), (2, LONG, "b"), (9, LONG, "a"), (1, None, None), (3, "", "a"), (5, " \t\n", ""), (6, LONG + " #", "b"), (7, "A B " * 300, "b"),
    (8, "same " * 250, "a"), (10, LONG.replace("w", "W"), "a"), (11, "é x" * 70_000, "c"), (12, "x $ | C", "c"),
]
LABELS = [(2, 1, 0), (4, 1, 1), (9, 0, 1), (9, 1, None), (6, None, None), (3, 1, 0), (99, 1, 1)]


def failing(i, text, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
             bool(re.search(r"[#$%&*|]", text)), first[text] < i)
    return {f for f, fails in zip("ABCDE", tests) if fails}


def test_every_order_equals_one_document_after_another(spark):
    docs = spark.createDataFrame([(*d, "x", 1) for d in DOCS], "doc_id long, text string, source string, part string, n int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_orders(filter_audit.count_failures(docs, labels)).collect()}
    first = {}
    for i, text, _ in DOCS:
        first[text or ""] = min(i, first.get(text or "", i))
    want = {}
    for part in {d[2] or "" for d in DOCS}:
        rows = [(i, failing(i, text or "", first)) for i, text, source in DOCS if (source or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                flagged = [sum(any(i == j and row[c] == 1 for j, *row in LABELS) for i, _ in gone) for c in (0, 1)]
                want[part, order, step] = [len(left), len(gone), sum(f in r[1] for r in rows) - len(gone), sum(r[1] == {f} for r in rows), *flagged]
                total[f] += len(gone)
        for (p, order, step), row in want.items():
            if p == part:
                row.append(total[order[step - 1]])
    assert got == {k: tuple(v) for k, v in want.items()}


def test_no_documents_give_no_rows(spark):
    docs, labels = (spark.createDataFrame([], s) for s in ("doc_id long, text string, source string", "doc_id long, quality int, toxic int"))
    assert filter_audit.audit_orders(filter_audit.count_failures(docs, labels)).count() == 0


def test_weights_are_those_of_the_shapley_value():
    for n in (2, 3, 5):
        for i, weights in enumerate(filter_audit.shapley_weights(n)):
            for coalition, weight in enumerate(weights):
                size = coalition.bit_count() - (coalition >> i & 1)
                share = Fraction(factorial(size) * factorial(n - size - 1), factorial(n))
                assert weight == (share if coalition >> i & 1 else -share if coalition else 0) * factorial(n)
