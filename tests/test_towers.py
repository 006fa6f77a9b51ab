"""Dense towers as column expressions."""

import numpy as np
from pyspark.sql import functions as F

from reelbandit.operators import towers


def test_each_layer_is_computed_once(spark):
    # If every output computed the layer below again, this would take 8 ** 9 inner products for a row.
    layers = [towers.seeded_layer(8, 8, 0, f"layer{i}", 2.0) for i in range(10)]
    x = np.arange(8) / 8 - 0.3
    got = spark.createDataFrame([(x.tolist(),)], "x array<double>").select(towers.tower(F.col("x"), layers, "tanh").alias("y")).first().y
    for w, b in layers:
        x = np.tanh(np.array(w) @ x + b)
    assert np.allclose(got, x)
