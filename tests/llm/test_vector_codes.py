"""Vector codes against plain integer arithmetic."""

import hashlib
import math

import numpy as np
import pytest

from reelbandit.llm import vector_codes


def plain_codes(vectors):
    """Codes, errors and codebooks of equally long lists of integers, in order of their keys."""
    width = len(vectors[0]) // 8
    parts = [[v[p * width:(p + 1) * width] for v in vectors] for p in range(8)]
    books = [p[:16] for p in parts]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))
    for _ in range(6):
        for p in range(8):
            chosen = [nearest(x, books[p])[1] for x in parts[p]]
            groups = [[x for x, k in zip(parts[p], chosen) if k == j] for j in range(len(books[p]))]
            books[p] = [[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(groups, books[p])]
    found = [[nearest(parts[p][i], books[p]) for p in range(8)] for i in range(len(vectors))]
    return ["".join(f"{k:02x}" for _, k in f) for f in found], [sum(d for d, _ in f) for f in found], books


@pytest.mark.parametrize("n", [3, 300])
def test_codes_equal_plain_arithmetic(spark, tmp_path, n):
    x = np.random.default_rng(n).normal(size=(n, 16)).round(3)
    x[n // 2:n // 2 + n // 4] = x[0]
    x[1] *= 3000  # needs two limbs
    odd = [(-5, None, 1), (-4, [None] * 16, 1), (-3, [math.nan] * 16, 1), (-2, [math.inf] * 16, None)]
    labels = [None if i % 7 == 0 else i % 3 for i in range(n)]
    rows = [(3 * i, v.tolist(), label, "x") for i, (v, label) in enumerate(zip(x, labels))]
    table = spark.createDataFrame([*rows[::-1], *((*o, "x") for o in odd)], "vec_id long, embedding array<double>, label int, code string")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r.vec_id: tuple(r)[1:] for r in vector_codes.embedding_codes(spark, str(tmp_path)).collect()}
    codes, errors, books = plain_codes([[math.floor(4096 * c) for c in v] for v in x.tolist()])
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    by_label = {label: sum(e for e, other in zip(errors, labels) if other == label) for label in labels}
    assert got == {3 * i: (codes[i], errors[i], by_label[labels[i]], digest) for i in range(n)}
    kept = vector_codes.usable_vectors(table)
    coded = vector_codes.add_codes(kept, vector_codes.fit_codebooks(kept))
    assert coded.columns == ["vec_id", "label", "code", "error"] and coded.count() == n


def test_odd_lengths_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, []), (3, [1e300] * 9), (3, [0.0] * 9)], "vec_id long, embedding array<double>")
    coded = vector_codes.add_codes(table, vector_codes.fit_codebooks(table)).collect()
    assert len(coded) == 4 and all(len(r.code) == 16 and r.error == 0 for r in coded)
    assert vector_codes.add_codes(table.limit(0), vector_codes.fit_codebooks(table.limit(0))).count() == 0


def test_products_of_limbs_are_exact():
    rng = np.random.default_rng(0)
    for bits in (0, 5, 23, 24, 25, 30):
        a, b = rng.integers(-2**bits, 2**bits, (40, 8)), rng.integers(-2**bits, 2**bits, (16, 8))
        assert (vector_codes.exact_products(a, b) == a @ b.T).all()
