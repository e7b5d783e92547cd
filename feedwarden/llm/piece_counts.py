"""Count subword pieces of whole texts without building their id lists.

No piece of the vocabulary has a space after a visible character, so a text can be
cut before every run of spaces and each stretch segmented alone. The pieces of each
distinct stretch are counted once, joined to the stretch's frequency in every
document, and summed. Stretch and frequency meet inside the task that reads the
document: the table of (document, stretch) pairs is about as large as the corpus, so
shuffling it would cost more than counting a stretch again in another task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from operator import mul

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.batches import map_texts, model_bytes
from feedwarden.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
MAX_TOKENS = 4096
_REMEMBERED = 600_000  # distinct stretches kept per task
_SPACE = "▁"  # stands for a space in the vocabulary
_RUNS = regex.compile(f"{_SPACE}+[^{_SPACE}]*").findall


class PieceCounter:
    """Counts pieces as the SentencePiece model does, without begin or end marks."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.encode = SentencePieceProcessor(model_proto=model).encode
        self.known: dict[str, int] = {}

    def stretches(self, text: str) -> Counter[str]:
        """Frequency of each stretch; the first space of a stretch is left out.

        The model puts a space before the text, and again before each stretch it is
        given, so every stretch is stored without one.
        """
        if not text:
            return Counter()
        if "  " not in text and _SPACE not in text and text[0] != " " and text[-1] != " ":
            return Counter(text.split(" "))
        return Counter(s[1:] for s in _RUNS(_SPACE + text.replace(" ", _SPACE)))

    def __call__(self, texts: list[str]) -> list[int]:
        frequencies = [self.stretches(t) for t in texts]
        if len(self.known) > _REMEMBERED:
            self.known = {}
        new = [*set().union(*frequencies).difference(self.known)]
        self.known.update(zip(new, map(len, self.encode(new, num_threads=1)), strict=True))
        if "" in self.known:
            self.known[""] = 1  # a lone space, which the model would not add to an empty text
        pieces = self.known.__getitem__
        return [sum(map(mul, map(pieces, f), f.values())) for f in frequencies]


def count_pieces(docs: DataFrame, folder: str | None = None, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``n_tokens``, the number of pieces of each whole text (0 for null or empty).

    Rows are independent, so repeated rows stay repeated. The text column leaves the
    result unless ``keep_text`` is set.
    """
    data = docs.sparkSession.sparkContext.broadcast(model_bytes(MODEL, folder))

    def start() -> Callable[[list[str]], list[pa.Array]]:
        count = PieceCounter(data.value)
        return lambda texts: [pa.array(count(texts), pa.int64())]

    return map_texts(docs, text, start, "n_tokens bigint", keep_text=keep_text)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of 4,096 tokens."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "text"
    )
    return count_pieces(docs).withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
