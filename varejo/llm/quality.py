"""Text quality scores from a small byte-level convolutional network in numpy.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it.  Every byte is
described by its kind (lower case, upper case, digit, white space, punctuation, other) and
by whether the six bytes from it on already occurred in the chunk.  Learned filters slide
over these channels; each filter keeps its strongest response per chunk.  The maximum and
the mean over all chunks are combined into one probability.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm.common import documents, free_name
from varejo.llm.language import fold
from varejo.sources.tables import read_table

CHUNK, STEP = 256, 224
WIDTH, STRIDE, FILTERS = 8, 4, 16
KINDS = 7
SAMPLE = 1000  # about so many labelled documents per class are learned from
PIECE = 256  # chunks looked at together
THRESHOLD = 0.3

_KIND = np.full(256, 5)
_KIND[33:127] = 4
_KIND[[9, 10, 11, 12, 13, 32]] = 3
_KIND[48:58] = 2
_KIND[65:91] = 1
_KIND[97:123] = 0
_KIND[128:] = 0  # letters beyond ASCII


def chunks(text: bytes | None) -> np.ndarray:
    """Overlapping chunks over the whole text, the last one ending with it; zeros fill a short text."""
    data = np.frombuffer(text or b"", np.uint8)
    if len(data) <= CHUNK:
        return np.pad(data, (0, CHUNK - len(data)))[None, :]
    starts = np.append(np.arange(0, len(data) - CHUNK, STEP), len(data) - CHUNK)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts]


def patches(data: np.ndarray) -> np.ndarray:
    """What the filters see: per chunk and position, ``WIDTH`` bytes of ``KINDS`` channels."""
    n = len(data)
    channels = np.zeros((n, CHUNK, KINDS), np.float32)
    np.put_along_axis(channels, _KIND[data][:, :, None], 1, axis=2)
    channels[data == 0] = 0
    grams = np.zeros((n, CHUNK - 5), np.uint32)
    for i in range(6):
        grams = grams * np.uint32(16777619) + data[:, i : CHUNK - 5 + i]
    slots = (grams >> np.uint32(20)) + np.arange(n, dtype=np.uint32)[:, None] * np.uint32(4096)
    place = np.arange(slots.size)
    first = np.zeros(n * 4096, np.int64)
    first[slots.ravel()[::-1]] = place[::-1]
    channels[:, : CHUNK - 5, KINDS - 1] = (first[slots.ravel()] != place).reshape(slots.shape) & (data[:, : CHUNK - 5] != 0)
    flat = channels.reshape(n, CHUNK * KINDS)
    view = np.lib.stride_tricks.sliding_window_view(flat, WIDTH * KINDS, axis=1)[:, :: STRIDE * KINDS]
    return view.reshape(n, -1, WIDTH * KINDS)


class ByteNet:
    """Filters, a maximum per chunk, and a logistic layer over maximum and mean of the chunks."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.weights = [
            (random.standard_normal((WIDTH * KINDS, FILTERS)) * 0.2).astype(np.float32),
            np.zeros(FILTERS, np.float32),
            (random.standard_normal(2 * FILTERS) * 0.2).astype(np.float32),
            np.zeros(1, np.float32),
        ]

    def _responses(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        filters, bias = self.weights[:2]
        response = seen @ filters + bias
        return response.max(axis=1), response

    def score(self, text: bytes | None) -> float:
        """Probability of good quality of the whole text."""
        data, strongest = chunks(text), []
        for start in range(0, len(data), 64):
            strongest.append(np.maximum(self._responses(patches(data[start : start + 64]))[0], 0))
        strongest = np.concatenate(strongest)
        joined = np.concatenate((strongest.max(axis=0), strongest.mean(axis=0)))
        return float(1 / (1 + np.exp(-np.clip(joined @ self.weights[2] + self.weights[3][0], -30, 30))))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.01):
        """Adam on the log loss, both classes weighted alike; ``texts`` holds each text's chunks."""
        weight = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum())) * len(labels)
        random = np.random.default_rng(11)
        first, second, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for start in range(0, len(order), batch):
                chosen, step = order[start : start + batch], step + 1
                grads = self._gradients([texts[i] for i in chosen], labels[chosen], weight[chosen])
                for i, grad in enumerate(grads):
                    first[i] = 0.9 * first[i] + 0.1 * grad
                    second[i] = 0.999 * second[i] + 0.001 * grad**2
                    change = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
                    self.weights[i] = (self.weights[i] - rate * change).astype(np.float32)
        return self

    def _gradients(self, texts: list[np.ndarray], labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        data, pieces = np.concatenate(texts), []
        for start in range(0, len(data), PIECE):
            seen = patches(data[start : start + PIECE])
            strongest, response = self._responses(seen)
            # Of a chunk only the patch that each filter responds to most is needed later.
            pieces.append((strongest, seen[np.arange(len(seen))[:, None], response.argmax(axis=1)]))
        strongest, seen = (np.concatenate(part) for part in zip(*pieces))
        active = np.maximum(strongest, 0)
        grads = [np.zeros_like(w) for w in self.weights]
        back, at = np.zeros_like(active), 0
        for text, label, share in zip(texts, labels, weight):
            own = active[at : at + len(text)]
            joined = np.concatenate((own.max(axis=0), own.mean(axis=0)))
            logit = np.clip(joined @ self.weights[2] + self.weights[3][0], -30, 30)
            error = share * (1 / (1 + np.exp(-logit)) - label) / len(texts)
            grads[2] += error * joined
            grads[3] += error
            back[at + own.argmax(axis=0), np.arange(FILTERS)] += error * self.weights[2][:FILTERS]
            back[at : at + len(text)] += error * self.weights[2][FILTERS:] / len(text)
            at += len(text)
        back *= strongest > 0
        for f in range(FILTERS):
            grads[0][:, f] = back[:, f] @ seen[:, f]
        grads[1] = back.sum(axis=0)
        return grads


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ByteNet:
    """A network learned from about ``sample`` labelled documents per class.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); other values are left out.
    Documents are drawn by a hash of their id and learned from as a whole.  Without labels
    of both classes the network stays untrained, with a score of about one half.
    """
    labels = labels.where(F.col("quality").isin(0, 1))
    counts = {row["quality"]: row["count"] for row in labels.groupBy("quality").count().collect()}
    net = ByteNet()
    if len(counts) < 2:
        return net
    share = F.when(F.col("quality") == 1, sample / counts[1]).otherwise(sample / counts[0])
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("doc_id", "quality")

    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int"), F.col("text").cast("binary").alias("text")
    )
    rows = sorted(texts.collect(), key=lambda row: (row["doc_id"], row["text"] or b""))
    data = [chunks(row["text"]) for row in rows]
    return net.fit(data, np.array([row["quality"] for row in rows])) if rows else net


def quality_score(net: ByteNet, text: Column) -> Column:
    """Probability of good quality as a column; NULL counts as the empty text."""

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(net.score)

    return score(F.coalesce(text, F.lit("")).cast("binary"))


def learn_from_tables(spark: SparkSession, tables_dir: str) -> ByteNet:
    """The network learned from four of five folds of the labelled documents."""
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    return learn_quality(documents(spark, tables_dir), labels)


def keep_good_documents(docs: DataFrame, net: ByteNet, threshold: float = THRESHOLD) -> DataFrame:
    """The rows, all columns kept, whose text scores at least ``threshold``."""
    score = free_name(docs, "score")
    return docs.withColumn(score, quality_score(net, F.col("text"))).where(F.col(score) >= threshold).drop(score)


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; one fold in five is held out from learning."""
    net = learn_from_tables(spark, tables_dir)
    scored = documents(spark, tables_dir).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality_score(net, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
