"""Turn documents into fill-in-the-middle examples.

A text is cut at two places into prefix, middle and suffix, and the middle moves to the
end, so that a model learns to write it from both sides. Cuts and forms follow from a hash
of the document's id: the same id and seed always give the same example. The texts are
taken apart and put together again as Arrow arrays, a batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwarden.llm.batches import pieces
from feedwarden.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LIMIT = 500_000  # characters taken apart at once
ADDED = "n int, form string, prefix_chars int, middle_chars int, example string"


def characters(texts: pa.Array) -> pa.ListArray:
    """Each text as the list of its code points; the bytes are shared, not copied."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    starts = np.flatnonzero((raw & 0xC0) != 0x80).astype(np.int32)
    chars = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, np.int32(len(raw)))), pa.py_buffer(raw))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, bounds - bounds[0]).astype(np.int32)), chars)


def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> list[pa.Array]:
    """Prefix, middle and suffix of each text; the cuts are numbers of code points."""
    units = characters(texts)
    text, unit = pc.list_parent_indices(units), pc.list_flatten(units)
    ordinal = pc.subtract(pa.array(np.arange(len(unit))), pc.take(units.offsets, text))
    after_first = pc.greater_equal(ordinal, pc.take(first, text))
    after_second = pc.greater_equal(ordinal, pc.take(second, text))
    roles = [pc.invert(after_first), pc.and_not(after_first, after_second), after_second]
    sizes = [first, pc.subtract(second, first), pc.subtract(pc.list_value_length(units), second)]
    parts = []
    for role, size in zip(roles, sizes, strict=True):
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(size.cast(pa.int32()))])
        parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(unit, role)), ""))
    return parts


def cut_long(text: str, first: int, second: int) -> list[pa.Array]:
    """``cut`` for one text of any length, a stretch at a time."""
    parts = []
    for start in range(0, len(text), LIMIT):
        stretch = text[start : start + LIMIT]
        at = np.clip(np.array([first, second]) - start, 0, len(stretch)).astype(np.int32)
        parts.append([p[0].as_py() for p in cut(pa.array([stretch]), pa.array(at[:1]), pa.array(at[1:]))])
    return [pa.array(["".join(p)]) for p in zip(*parts, strict=True)]


def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill the column ``example`` from the text, the form and the two cuts."""
    for batch in batches:
        texts = batch.column("_text").to_pylist()
        for start, end in pieces(texts, LIMIT):
            part = batch.slice(start, end - start)
            text, first, second = (part.column(c) for c in ("_text", "_first", "_second"))
            long = end - start == 1 and len(texts[start]) > LIMIT
            prefix, middle, suffix = cut_long(texts[start], first[0].as_py(), second[0].as_py()) if long else cut(text, first, second)
            psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
            spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
            form = part.column("form")
            example = pc.if_else(pc.equal(form, "plain"), text, pc.if_else(pc.equal(form, "psm"), psm, spm))
            kept = part.drop_columns(["_text", "_first", "_second"])
            yield kept.append_column("example", example)


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """``docs`` with one example each: ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``example``.

    ``percent`` of the documents are rearranged: as prefix, suffix, middle (form ``psm``) or,
    for ``spm_percent`` of them, as suffix, prefix, middle (``spm``). All others stay as they
    are (``plain``, without prefix and middle sizes), as do empty texts and texts that contain one of
    the markers, so that ``restored`` gives back every text. ``n`` is the number of code
    points. A null text is empty; rows without an id share the cuts' hash of an empty id.
    Existing columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(i: int, below: Column | int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") % below

    one, two = draw(0, F.char_length(text) + 1), draw(1, F.char_length(text) + 1)
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (draw(2, 100) >= percent), "plain").when(draw(3, 100) < spm_percent, "spm").otherwise("psm")
    new = StructType.fromDDL(ADDED)
    others = [c for c in docs.columns if c not in new.names]
    placed = docs.select(
        *others,
        F.char_length(text).alias("n"),
        form.alias("form"),
        F.least(one, two).cast("int").alias("_first"),
        F.greatest(one, two).cast("int").alias("_second"),
        text.alias("_text"),
    )
    rearranges = F.col("form") != "plain"
    placed = placed.select(
        *others,
        "n",
        "form",
        F.when(rearranges, F.col("_first")).alias("prefix_chars"),
        F.when(rearranges, F.col("_second") - F.col("_first")).alias("middle_chars"),
        "_first",
        "_second",
        "_text",
    )
    schema = StructType([*(docs.schema[c] for c in others), *new])
    return placed.mapInArrow(rearranged, schema)


def restored(example: Column, form: Column) -> Column:
    """The original text of an example."""
    parts = F.split(example, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2)))
        .when(form == "spm", F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1)))
        .otherwise(example)
    )


def document_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example of every document by its digest, with the digest of the text restored from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id",
        F.col("n").cast("bigint").alias("n"),
        "form",
        F.col("prefix_chars").cast("bigint").alias("prefix_chars"),
        F.col("middle_chars").cast("bigint").alias("middle_chars"),
        F.sha2("example", 256).alias("output_sha256"),
        F.sha2(restored(F.col("example"), F.col("form")), 256).alias("restored_sha256"),
    )
