"""Feed whole texts to vectorised Python code in pieces of bounded memory."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Characters handed to one call at a time; a longer text is a piece of its own.
PIECE_CHARS = 2_000_000


def pieces(values: list[str], limit: int = PIECE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges ``[start, end)`` over ``values`` holding about ``limit`` characters each."""
    start = size = 0
    for i, value in enumerate(values):
        if size and size + len(value) > limit:
            yield start, i
            start, size = i, 0
        size += len(value)
    if start < len(values):
        yield start, len(values)


def map_texts(
    df: DataFrame,
    column: str,
    start: Callable[[], Callable[[list[str]], list[pa.Array]]],
    added: str,
    limit: int = PIECE_CHARS,
    keep_text: bool = False,
) -> DataFrame:
    """Add the columns ``added`` (a DDL string), computed from the text in ``column``.

    ``start`` is called once per task and returns a function from a list of texts
    to one Arrow array per added column. Null texts are passed as empty. The text
    column itself leaves the result unless ``keep_text`` is set.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in df.schema.fields if (keep_text or f.name != column) and f.name not in new.names]
    schema = StructType([*kept, *new.fields])
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            texts = [t or "" for t in batch.column(column).to_pylist()]
            rest = [batch.column(n) for n in names]
            for a, b in pieces(texts, limit):
                columns = [c.slice(a, b - a) for c in rest] + work(texts[a:b])
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.mapInArrow(run, schema)


def model_bytes(name: str, folder: str | None) -> bytes:
    """A vocabulary file, read on the driver; ``folder`` defaults to TOKENIZER_DIR.

    The bytes travel with the tasks, so executors need no copy of the file. Their
    size is that of one public vocabulary, a few megabytes.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, name), "rb") as f:
        return f.read()
