"""Discounted sums over long and short sequences, against a plain loop."""

import numpy as np
import pytest
from reelbandit.operators.timelines import discounted_suffix_sums


@pytest.mark.parametrize("gamma, block_rows", [(0.999, 1_000_000), (0.999, 700), (0.4, 7)])
def test_sums_equal_a_plain_loop(spark, gamma, block_rows):
    sizes = {1: 50_000 if block_rows > 500 else 3000, 2: 3, 3: 1, 4: 701}
    rng = np.random.default_rng(1)
    values = {k: rng.normal(size=n).round(3) for k, n in sizes.items()}
    table = spark.createDataFrame([(k, i + 1, float(v)) for k, x in values.items() for i, v in enumerate(x)], "key long, place long, value double")
    got = discounted_suffix_sums(table, "key", "place", "value", "g", gamma, block_rows).toPandas()
    assert len(got) == sum(sizes.values())
    for k, x in values.items():
        total, want = 0.0, []
        for v in x[::-1]:
            total = v + gamma * total
            want.append(total)
        assert np.allclose(got[got.key == k].sort_values("place").g, want[::-1], atol=1e-9)
