"""Fluency scores by masked pseudo-likelihood: every word predicted from the words on both sides.

Words are mapped to classes: the most frequent ones have one each, the others
share classes by ending.  Spark counts all (left, middle, right) windows of the
corpus, and a small network learns from these counts to predict the middle
class.  Its gradient is summed over the counted windows in tasks, so training
covers every document though only a model-sized sum reaches the driver.  A
word's probability is that of its class times its smoothed share of the class,
from a table of all words of the corpus that stays in Spark.  A text's score is
the sum of the log-probabilities of its words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbandit.llm.batches import add_columns
from reelbandit.session import materialize, ship_package

FREQUENT_WORDS = 319
ENDINGS = 64
CLASSES = 1 + FREQUENT_WORDS + ENDINGS  # class 0 is the edge of a text
WIDTH = 16
PASSES = 20
LEARNING_RATE = 0.1
TRAINING_PARTS = 16
COUNTED_WORDS = 2_000_000
UNSEEN_COUNT = 0.1  # what smoothing adds to each word's count, and the count of a word that the corpus lacks


class WordClasses(dict):
    """Class of each word (lower-case UTF-8 bytes); less frequent ones are found by their last two bytes.

    ``unseen`` has, by class, the log-probability of a word that the corpus lacks.  ``seen``
    is a table of all less frequent words: ``hash``, and by how much theirs is higher (``gain``).
    """

    def __init__(self, frequent: dict[bytes, int], unseen: np.ndarray, seen: DataFrame | None):
        super().__init__(frequent)
        self.unseen, self.seen = unseen, seen

    def __reduce__(self):
        return WordClasses, (dict(self), self.unseen, None)  # the table of words isn't sent to workers

    def __missing__(self, word: bytes) -> int:
        return 1 + FREQUENT_WORDS + zlib.crc32(word[-2:]) % ENDINGS

    def of(self, words: list[bytes]) -> list[int]:
        return [self[w] for w in words]


@dataclass
class WindowNetwork:
    """Weights of the left and right neighbour, of the middle class, and its bias."""

    classes: WordClasses
    left: np.ndarray
    right: np.ndarray
    middle: np.ndarray
    bias: np.ndarray

    def hidden(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.tanh(self.left[left] + self.right[right])

    @cached_property
    def hidden_of_pairs(self) -> np.ndarray:
        """:meth:`hidden` of every left and right class."""
        return self.hidden(*np.divmod(np.arange(CLASSES**2), CLASSES))

    def log_normalisers(self) -> np.ndarray:
        """For each left and right class, the logarithm of the summed exponentials over the middle classes."""
        every = np.arange(CLASSES)
        return np.array([_log_sum(self.hidden(np.full(CLASSES, i), every) @ self.middle.T + self.bias) for i in every])


def _log_sum(logits: np.ndarray) -> np.ndarray:
    top = logits.max(axis=1)
    return top + np.log(np.exp(logits - top[:, None]).sum(axis=1))


def frequent_words(docs: DataFrame, text: str = "text") -> WordClasses:
    """Classes of the most frequent words of all texts, ties going to the smaller word, and the shares of the others."""
    lower = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.split(lower, r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
    counts = materialize(words.groupBy("word").count())
    top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).collect()
    others = counts.where(~F.col("word").isin([r["word"] for r in top]))
    ending = F.crc32(F.substring(F.col("word").cast("binary"), -2, 2)) % ENDINGS
    unseen = np.zeros(CLASSES)
    for r in others.groupBy(ending.alias("ending")).agg(F.sum("count").alias("n"), F.count("*").alias("words")).collect():
        unseen[1 + FREQUENT_WORDS + r["ending"]] = np.log(UNSEEN_COUNT / (r["n"] + UNSEEN_COUNT * (r["words"] + 1)))
    seen = others.select(F.xxhash64("word").alias("hash"), F.log1p(F.col("count") / UNSEEN_COUNT).alias("gain"))
    return WordClasses({r["word"].encode(): i + 1 for i, r in enumerate(top)}, unseen, seen)


def count_windows(docs: DataFrame, classes: WordClasses, text: str = "text") -> DataFrame:
    """For each pair of neighbours ``(pair)``, how often each middle class stands between them in all texts."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
            windows, n = np.unique(np.concatenate(parts or [np.empty(0, np.int64)]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(windows // CLASSES), pa.array(windows % CLASSES), pa.array(n)],
                                              names=["pair", "middle", "n"])

        parts, size = [], 0
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                c = np.array([0, *classes.of((value.as_py() or b"").lower().split()), 0], np.int64)
                parts.append((c[:-2] * CLASSES + c[2:]) * CLASSES + c[1:-1])
                size += len(c)
                if size >= COUNTED_WORDS:
                    yield counted(parts)
                    parts, size = [], 0
        yield counted(parts)

    windows = docs.select(text).mapInArrow(count, "pair bigint, middle bigint, n bigint").groupBy("pair", "middle").agg(F.sum("n").alias("n"))
    return windows.groupBy("pair").agg(F.collect_list("middle").alias("middles"), F.collect_list("n").alias("counts"))


def train(windows: DataFrame, classes: WordClasses, passes: int = PASSES) -> tuple[WindowNetwork, list[float]]:
    """The network fitted to the counted windows, and the mean log loss before each pass.

    There are at most ``CLASSES`` squared pairs of neighbours, whatever the corpus.
    """
    stored = materialize(windows.repartition(TRAINING_PARTS, "pair"))
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, 0.1, (CLASSES, WIDTH)) for _ in range(3)] + [np.zeros(CLASSES)]
    first, second, losses = [0.0] * 4, [0.0] * 4, []
    for step in range(1, passes + 1):
        network = WindowNetwork(classes, *weights)
        sums = stored.mapInArrow(_gradient(network), "gradient binary").collect()
        total = np.sum([np.frombuffer(r[0]) for r in sums], axis=0) if sums else np.zeros(2)
        if not total[0]:
            return network, losses  # no words at all
        losses.append(total[1] / total[0])
        gradient = np.split(total[2:] / total[0], np.cumsum([w.size for w in weights])[:-1])
        for i, g in enumerate(gradient):
            g = g.reshape(weights[i].shape)
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g**2
            weights[i] = weights[i] - LEARNING_RATE * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return WindowNetwork(classes, *weights), losses


def _gradient(network: WindowNetwork):
    """Sums over counted windows: their number, the log loss and its gradient."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2)
        grads = [np.zeros_like(w) for w in (network.left, network.right, network.middle, network.bias)]
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                pair = part.column(0).to_numpy()
                sizes = np.diff(part.column(1).offsets.to_numpy())
                counts = np.zeros((len(pair), CLASSES))
                counts[np.repeat(np.arange(len(pair)), sizes), part.column(1).flatten().to_numpy()] = part.column(2).flatten().to_numpy()
                left, right = pair // CLASSES, pair % CLASSES
                hidden = network.hidden(left, right)
                logits = hidden @ network.middle.T + network.bias
                logs = logits - _log_sum(logits)[:, None]
                n = counts.sum(axis=1)
                total += n.sum(), -(counts * logs).sum()
                error = np.exp(logs) * n[:, None] - counts
                back = (error @ network.middle) * (1 - hidden**2)
                np.add.at(grads[0], left, back)
                np.add.at(grads[1], right, back)
                grads[2] += error.T @ hidden
                grads[3] += error.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([total, *[g.ravel() for g in grads]]).tobytes()], pa.binary())], names=["gradient"])

    return run


def score_texts(docs: DataFrame, network: WindowNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``log_likelihood``, the sum over all words, in place of ``text``; 0 for a null or empty one."""
    model = docs.sparkSession.sparkContext.broadcast((network, network.log_normalisers()))

    def compute(texts: list[bytes]) -> list:
        import xxhash

        net, normalisers = model.value
        words = [t.lower().split() for t in texts]
        classes = [net.classes.of(of_text) for of_text in words]
        rare = [Counter([w for w, x in zip(*pair) if x > FREQUENT_WORDS]) for pair in zip(words, classes)]
        hashes = [np.array([xxhash.xxh64_intdigest(w, 42) for w in n], np.uint64).view(np.int64) for n in rare]  # as Spark's xxhash64
        flat = [0]
        for of_text in classes:
            flat += of_text
            flat.append(0)
        c = np.array(flat, np.int64)
        sums = np.zeros(len(c) - 2)
        for at in range(0, len(sums), 1 << 16):
            left, middle, right = (c[at + i:at + i + min(1 << 16, len(sums) - at)] for i in range(3))
            sums[at:at + len(left)] = (np.einsum("ij,ij->i", net.hidden_of_pairs[left * CLASSES + right], net.middle[middle]) + net.bias[middle]
                                       - normalisers[left, right] + net.classes.unseen[middle])
        lengths = np.array([len(x) for x in classes])
        ends = np.cumsum(lengths + 1) - 1
        before = np.concatenate(([0.0], np.cumsum(sums)))
        return [lengths.tolist(), (before[ends] - before[ends - lengths]).tolist(), hashes, [list(n.values()) for n in rare]]

    rows = materialize(add_columns(docs.withColumn("_row", F.monotonically_increasing_id()), text,
                                   "n_words bigint, log_likelihood double, _hashes array<bigint>, _times array<int>", compute).drop(text))
    words = rows.select("_row", F.explode(F.arrays_zip("_hashes", "_times")).alias("word")).select("_row", F.col("word._hashes").alias("hash"), "word._times")
    gains = words.join(network.classes.seen, "hash").groupBy("_row").agg(F.sum(F.col("gain") * F.col("_times")).alias("_gain"))
    kept = [c for c in docs.columns if c not in (text, "n_words", "log_likelihood", "_row", "_hashes", "_times")]
    return rows.select("_row", *kept, "n_words", "log_likelihood").join(gains, "_row", "left").select(
        *kept, "n_words", (F.col("log_likelihood") + F.coalesce("_gain", F.lit(0.0))).alias("log_likelihood"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    classes = frequent_words(docs)
    network, _ = train(count_windows(docs, classes), classes)
    return score_texts(docs, network).select("doc_id", "n_words", "log_likelihood", F.when(
        F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("mean_log_likelihood"))
