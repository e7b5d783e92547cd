"""Remove lines that repeat, exactly or nearly, anywhere in the corpus.

A line is the set of its runs of five characters, so that a changed character or a short
added word leaves a line of 60 characters similar to its original. MinHash signatures of these sets are
cut into short bands, so that few similar pairs are missed; lines that share a band
are compared by exact Jaccard similarity; linked lines form components, and one line
of each component stays where it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.batches import map_texts, pieces
from feedwarden.llm.links import rows_in, similar_groups, sketches
from feedwarden.sources.tables import read_table
from feedwarden.storage import materialize

CHARS = 5  # characters in a run
SIMILAR = 0.8
BANDS, ROWS = 14, 5  # a pair at 0.8 shares a band with probability 0.996
_PIECE = 50_000  # characters worked on at once, small enough for the processor's cache

_RANDOM = np.random.default_rng(20)
_FLIP, _TURN = _RANDOM.integers(0, 1 << 32, (2, BANDS * ROWS), dtype=np.uint32) | np.uint32(1)
_BAND_TURN = _RANDOM.integers(0, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)


def runs(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``CHARS`` characters, and where each line's runs start and end.

    A shorter line has one run, the whole line.
    """
    padded = [line if len(line) >= CHARS else line.ljust(CHARS, "\0") for line in lines]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(p) for p in padded])
    starts = np.append(0, ends[:-1])
    h = chars * np.uint32(0x9E3779B1)
    for gap, turn in ((1, 0x85EBCA6B), (2, 0xC2B2AE35)):  # runs of 2 and 4
        h = (h[:-gap] ^ (h[:-gap] >> np.uint32(15))) * np.uint32(turn) + h[gap:]
    h = (h[:-1] ^ (h[:-1] >> np.uint32(13))) * np.uint32(0x165667B1) + chars[CHARS - 1 :] * np.uint32(0x2545F491)
    h = (h ^ (h >> np.uint32(16))) * np.uint32(0x7FEB352D)
    return h ^ (h >> np.uint32(15)), np.stack([starts, ends - CHARS + 1], 1)


def signature_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The band keys of each line's MinHash signature, and its sketch."""
    hashes, bounds = runs(lines)
    flat = bounds.ravel()
    flat = flat[:-1] if flat[-1] >= len(hashes) else flat
    least = np.empty((len(lines), BANDS * ROWS), np.uint64)
    turned = np.empty_like(hashes)
    for i in range(BANDS * ROWS):
        np.multiply(np.bitwise_xor(hashes, _FLIP[i], out=turned), _TURN[i], out=turned)
        least[:, i] = np.minimum.reduceat(turned, flat)[::2]
    keys = (least.reshape(-1, BANDS, ROWS) * _BAND_TURN).sum(2, dtype=np.uint64)
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + np.arange(BANDS, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(29))).view(np.int64), sketches(least)


def numbered_runs(lines: list[str]) -> np.ndarray:
    """The distinct hashed runs of all lines, sorted, each below its line's number in the upper 32 bits."""
    hashes, bounds = runs(lines)
    counts = bounds[:, 1] - bounds[:, 0]
    owner = np.repeat(np.arange(len(lines), dtype=np.uint64), counts)
    # A line's runs lie one after another; the few between two lines belong to none.
    at = np.arange(len(owner)) + np.repeat(bounds[:, 0] - np.cumsum(counts) + counts, counts)
    both = np.sort(owner << np.uint64(32) | hashes[at])
    return both[np.append(True, both[1:] != both[:-1])]


def run_sets(lines: list[str]) -> list[np.ndarray]:
    """The distinct hashed runs of each line."""
    numbered = numbered_runs(lines)
    ends = np.searchsorted(numbered, np.arange(1, len(lines), dtype=np.uint64) << np.uint64(32))
    return np.split(numbered.astype(np.uint32), ends)


def maybe_similar(a: list[str], b: list[str], threshold: float) -> np.ndarray:
    """False for lines whose hashed runs already show that they are not similar.

    Two runs may share a hash by chance, so a line pair gets two common runs of grace.
    """
    one, two = numbered_runs(a), numbered_runs(b)
    merged = np.sort(np.concatenate([one, two]))
    sizes, common = (np.bincount((x >> np.uint64(32)).astype(np.int64), minlength=len(a)) for x in (merged, merged[1:][merged[1:] == merged[:-1]]))
    return (common + 2) * (1 + threshold) >= threshold * sizes


def similar(a: str, b: str, threshold: float) -> bool:
    """Whether the sets of character runs have at least this Jaccard similarity."""
    one, two = ({s[i : i + CHARS] for i in range(max(1, len(s) - CHARS + 1))} for s in (a, b))
    common = len(one & two)
    return common >= threshold * (len(one) + len(two) - common)


def text_lines(docs: DataFrame) -> DataFrame:
    """Every line that has a visible character: ``doc_id``, ``line_no`` (from 0), ``line``, ``line_id``."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"[^\s]")).withColumn("line_id", F.xxhash64("line"))


def repeated_lines(docs: DataFrame, threshold: float = SIMILAR) -> DataFrame:
    """The lines to remove: ``doc_id``, ``line_no``, ``line_id``, ``group_id``.

    Lines are grouped by similarity over the whole corpus. Of each group the first line
    stays, by ``doc_id`` (nulls last) and ``line_no``; the result lists all others.
    ``line_id`` is the hash of the line's text and ``group_id`` the least of its group.
    Blank lines are never removed. Null texts have no lines. A line that repeats within a
    document is removed there too. Rows with one ``doc_id`` count as one document, so
    repeated rows keep and lose the same lines.
    """
    lines = text_lines(docs)

    def sign(values: list[str]) -> list[pa.Array]:
        keys, sketch = signature_keys(values)
        offsets = np.arange(len(values) + 1, dtype=np.int32) * BANDS
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel())), pa.array(sketch)]

    signed = map_texts(lines, "line", lambda: sign, "keys array<bigint>, sketch bigint", limit=_PIECE)
    signed = materialize(signed.withColumnRenamed("line_id", "node"), "line-signatures")

    def fetch(nodes: DataFrame) -> DataFrame:
        texts = rows_in(lines.select(F.col("line_id").alias("node"), "line"), nodes, "node")
        return texts.dropDuplicates(["node"])

    def check(pairs: DataFrame) -> DataFrame:
        def compare(batches):
            for batch in batches:
                a, b = batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist()
                for start, end in pieces(a):
                    maybe = maybe_similar(a[start:end], b[start:end], threshold).tolist()
                    same = [m and similar(x, y, threshold) for m, x, y in zip(maybe, a[start:end], b[start:end], strict=True)]
                    yield batch.select(["a", "b"]).slice(start, end - start).filter(pa.array(same, pa.bool_()))

        return pairs.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a bigint, b bigint")

    found = similar_groups(signed, fetch, check, run_sets, threshold)
    # Groups of one text need no union: only texts with a similar partner change their id.
    marked = signed.select("doc_id", "line_no", "node").join(found, "node", "left")
    marked = marked.select("doc_id", "line_no", F.col("node").alias("line_id"), F.coalesce("component", "node").alias("group_id"))
    marked = materialize(marked, "placed-lines")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "line_no")
    first = marked.groupBy("group_id").agg(F.min(place).alias("first")).select(
        F.col("group_id").alias("_group"), F.col("first.doc_id").alias("_doc"), F.col("first.line_no").alias("_line")
    )
    # The place is part of the key, so the lines of a large group are spread over all tasks.
    is_first = (F.col("group_id") == F.col("_group")) & F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("line_no") == F.col("_line"))
    return marked.join(first, is_first, "left_anti").select("doc_id", "line_no", "line_id", "group_id").distinct()


def remove_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` with the lines listed in ``removed`` taken out of ``text``.

    All documents and columns stay; a document may end up with an empty text.
    """
    places = F.collect_set(F.struct("line_no", "line_id"))
    gone = removed.groupBy(F.col("doc_id").alias("id")).agg(places.alias("gone"))
    joined = docs.select(F.struct("*").alias("doc")).join(gone, F.col("doc.doc_id").eqNullSafe(F.col("id")), "left")
    # The line's own hash is compared too, so rows that share an id lose only lines that repeat.
    kept = F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("gone", F.struct(i.alias("line_no"), F.xxhash64(line).alias("line_id"))))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line to remove from the documents, with its place and its group."""
    return repeated_lines(read_table(spark, data_dir, "documents"))
