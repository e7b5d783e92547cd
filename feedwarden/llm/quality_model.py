"""Score document quality with a small convolutional network over bytes.

The text is read as UTF-8 bytes. Each byte has a learned vector, and another one for
where it starts four bytes that also stand a word or two before; learned filters look
at chunks of ``WIDTH`` bytes that start every ``STEP`` bytes, so that chunks overlap
and cover the whole document. The strongest answer of each filter anywhere in the
document goes into a logistic unit, which gives one probability.

The network is trained on the Spark driver from a bounded sample of labelled
documents (``MAX_TRAINING_DOCUMENTS``) and is a few thousand numbers, which travel
with the tasks that score the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.batches import map_texts
from feedwarden.sources.tables import read_table

STEP = 4  # bytes between chunk starts
BLOCKS = 4
WIDTH = STEP * BLOCKS  # bytes in a chunk
VECTOR = 6  # numbers per byte
FILTERS = 24
MAX_TRAINING_DOCUMENTS = 2_000
EPOCHS = 8
REACH = 28  # bytes back in which a repetition is noticed
CODES = 2 * 256 + 1  # bytes, repeated bytes, and the filler
ACCEPT = 0.3  # least score of a good document
FOLDS = 5
_PIECE_BYTES = 1 << 18


class Network(NamedTuple):
    """Weights: byte vectors (CODES, VECTOR), filters, filter offsets, output weights."""

    vectors: np.ndarray
    filters: np.ndarray  # (BLOCKS, STEP * VECTOR, FILTERS)
    offsets: np.ndarray
    output: np.ndarray  # FILTERS weights and a constant


def repeated(raw: np.ndarray) -> np.ndarray:
    """Whether each byte starts four bytes that also stand up to ``REACH`` bytes before."""
    found = np.zeros(len(raw), bool)
    if not len(raw):
        return found
    four = np.lib.stride_tricks.sliding_window_view(np.append(raw, np.zeros(3, np.uint8)), 4)
    four = np.ascontiguousarray(four).view(np.uint32).ravel()
    for back in range(2, min(REACH, len(raw))):
        found[back:] |= four[back:] == four[:-back]
    return found


def to_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts as codes, and the first chunk of each text.

    The last code fills up each text to whole steps and to at least one chunk.
    """
    parts, starts, at = [], [], 0
    for text in texts:
        raw = np.frombuffer(text.encode(), np.uint8)
        steps = max(-(-len(raw) // STEP), 1) + BLOCKS - 1
        codes = np.full(steps * STEP, CODES - 1, np.int16)
        codes[: len(raw)] = raw + 256 * repeated(raw).astype(np.int16)
        parts.append(codes)
        starts.append(at)
        at += steps
    return np.concatenate(parts), np.array(starts)


def answers(net: Network, codes: np.ndarray) -> np.ndarray:
    """Answer of every filter to the chunk that starts at each step."""
    steps = net.vectors[codes].reshape(-1, STEP * VECTOR)
    total = steps @ net.filters[0]
    for i in range(1, BLOCKS):
        total[:-i] += steps[i:] @ net.filters[i]
    return total


def strongest(net: Network, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Strongest answer of each filter in each text, after offset and squashing."""
    own = answers(net, codes)
    # The last steps of a text begin chunks that reach into the next text.
    ends = np.append(starts[1:], len(own)) - BLOCKS + 1
    bounds = np.stack([starts, ends], 1).ravel()[: -1 if ends[-1] >= len(own) else None]
    return np.tanh(np.maximum.reduceat(own, bounds, axis=0)[::2] + net.offsets)


def probability(net: Network, pooled: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(pooled.astype(np.float64) @ net.output[:-1] + net.output[-1])))


def score_texts(net: Network, texts: list[str]) -> np.ndarray:
    """Probability that each text is good. Short texts are read in groups, a long text by itself and whole."""
    pooled = np.full((len(texts), FILTERS), -1.0, np.float32)
    start = size = 0
    for i, text in enumerate([*texts, None]):
        if text is None or size > _PIECE_BYTES:
            if i > start:
                pooled[start:i] = strongest(net, *to_codes(texts[start:i]))
            start, size = i, 0
        size += len(text or "")
    return probability(net, pooled)


def train(texts: list[str], good: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Network:
    """Fit the network by Adam on small groups of whole documents.

    With labels of one kind only, or none, every text gets the share of good ones
    (1 without labels).
    """
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.5, (CODES, VECTOR)).astype(np.float32),
        rng.normal(0, (WIDTH * VECTOR) ** -0.5, (BLOCKS, STEP * VECTOR, FILTERS)).astype(np.float32),
        np.full(FILTERS, -1.0, np.float32),
        np.zeros(FILTERS + 1),
    )
    if not len(good) or good.min() == good.max():
        net.output[-1] = 8.0 if not len(good) or good.min() else -8.0
        return net
    net.output[:-1] = rng.normal(0, 0.3, FILTERS)
    weight = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    coded = [to_codes([t])[0] for t in texts]
    first = [np.zeros(w.shape) for w in net]
    second = [np.zeros(w.shape) for w in net]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 32):
            chosen = order[at : at + 32]
            codes = np.concatenate([coded[i] for i in chosen])
            steps = np.array([len(coded[i]) // STEP for i in chosen])
            starts = np.cumsum(steps) - steps
            own = answers(net, codes)
            best = np.stack([own[s : s + n - BLOCKS + 1].argmax(0) + s for s, n in zip(starts, steps, strict=True)])
            pooled = np.tanh(own[best, np.arange(FILTERS)] + net.offsets)
            error = (probability(net, pooled) - good[chosen]) * weight[chosen] / len(chosen)
            # Only the chunk with the strongest answer passes its error on.
            back = error[:, None] * net.output[:-1] * (1 - pooled**2)
            seen = codes[(best * STEP)[:, :, None] + np.arange(WIDTH)]
            chunks = net.vectors[seen].reshape(*best.shape, -1)
            filters = net.filters.reshape(WIDTH * VECTOR, FILTERS)
            d_filters = np.einsum("dfk,df->kf", chunks, back).reshape(net.filters.shape)
            d_vectors = np.zeros(net.vectors.shape)
            np.add.at(d_vectors, seen, (back[:, :, None] * filters.T).reshape(*seen.shape, VECTOR))
            grads = [d_vectors, d_filters, back.sum(0), np.append(error @ pooled, error.sum())]
            step += 1
            rate = 0.02 * (1 - epoch / epochs) + 0.001
            for w, g, m, v in zip(net, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(w.dtype)
    return net


def fold(doc_id: str = "doc_id"):
    """The fold of a document, 0 to 4; fold 0 is held out from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def train_on(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> Network:
    """Train on at most ``max_documents`` labelled documents outside the held-out fold.

    The sample is the same in every run. Rows without id or quality are not used.
    """
    known = labels.where(F.col("quality").isNotNull() & (fold() != 0)).groupBy("doc_id").agg(F.max("quality").alias("_good"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), "_good"
    )
    rows = sorted(texts.collect())
    return train([r[1] for r in rows], np.array([r[2] for r in rows], float))


def score(docs: DataFrame, net: Network, keep_text: bool = False) -> DataFrame:
    """Add ``quality_score``, 0 to 1, from the whole text alone (null texts are empty)."""

    def work(texts: list[str]) -> list[pa.Array]:
        return [pa.array(score_texts(net, texts), pa.float64())]

    return map_texts(docs, "text", lambda: work, "quality_score double", keep_text=keep_text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its quality score, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, train_on(docs, read_table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id",
        F.coalesce(fold() == 0, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPT).cast("int").alias("predicted"),
    )
