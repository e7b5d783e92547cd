"""Byte-level BPE: encode whole texts to token ids and decode ids to text.

Merging follows the definition of BPE: while any two neighbouring symbols form a
known pair, join the pair of lowest rank, leftmost first. A segment tree over the
ranks of all neighbouring pairs has that pair at its root; a merge changes three
leaves and the path above them. The trees of many words are kept side by side in
arrays and advance together, so one NumPy call performs a step for every word.

Each distinct stretch of text is encoded once per task and remembered up to a fixed
number of them, which bounds memory whatever the corpus holds.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedwarden.llm.batches import map_texts, model_bytes
from feedwarden.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
# The split pattern of byte-level vocabularies: contractions, words, numbers, signs, spaces.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_LOOSE_SPACE = re.compile(r" (?!\S)").search
_BEFORE_WORD = re.compile(r"(?= \S)").split

_NONE = np.iinfo(np.int64).max  # rank of a pair that cannot be merged
_CELLS = 1 << 18  # tree leaves held at once
_PIECE = 1_000_000  # characters encoded at once
_REMEMBERED = 300_000  # distinct stretches kept per task


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge ranks and token bytes of one byte-level BPE vocabulary file."""

    def __init__(self, data: bytes):
        spec = json.loads(data)
        ids = spec["model"]["vocab"]
        byte_of = byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*ids.values(), *self.special.values()])
        token = [b""] * size
        for text, i in ids.items():
            token[i] = bytes(byte_of[c] for c in text) if text not in self.special else text.encode()
        for text, i in self.special.items():
            token[i] = text.encode()
        self.token_length = np.array([len(t) for t in token])
        self.token_start = np.concatenate(([0], np.cumsum(self.token_length)[:-1]))
        self.token_bytes = np.frombuffer(b"".join(token), np.uint8)
        self.of_byte = np.zeros(256, np.int64)
        for c, b in byte_of.items():
            self.of_byte[b] = ids[c]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs])
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, ``_NONE`` where it is no pair; -1 is no symbol."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (right >= 0), self.pair_ranks[at], _NONE)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words on end, and the number of tokens of each word."""
        raw = [w.encode() for w in words]
        sizes = np.array([len(r) for r in raw])
        counts = np.zeros(len(raw), np.int64)
        parts, owners = [], []
        width = 2
        while width < 2 * max(2, sizes.max(initial=0)):
            group = np.flatnonzero((sizes <= width) & (sizes > (width // 2 if width > 2 else 0)))
            step = max(1, _CELLS // width)
            for i in range(0, len(group), step):
                chosen = group[i : i + step]
                ids, n = self._merge([raw[j] for j in chosen], sizes[chosen], width)
                counts[chosen] = n
                parts.append(ids)
                owners.append(np.repeat(chosen, n))
            width *= 2
        if not parts:
            return np.zeros(0, np.int64), counts
        return np.concatenate(parts)[np.argsort(np.concatenate(owners), kind="stable")], counts

    def _merge(self, raw: list[bytes], sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of at most ``width`` bytes, a power of two."""
        n = len(raw)
        filled = np.arange(width) < sizes[:, None]
        symbols = np.full((n, width), -1)
        symbols[filled] = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        # Rows are positions and columns are words; the last row stands for "no neighbour".
        symbols = np.vstack([symbols.T, np.full(n, -1)])
        after = np.repeat(np.arange(1, width + 2)[:, None], n, 1)
        before = after - 2
        tree = np.full((2 * width, n), _NONE)
        ranks = self.ranks(symbols[:-1], symbols[1:])
        # A leaf holds rank * width + position, so the least one is also the leftmost.
        tree[width:] = np.where(ranks == _NONE, _NONE, ranks % _NONE * width + np.arange(width)[:, None])
        level = width // 2
        while level:
            tree[level : 2 * level] = np.minimum(tree[2 * level : 4 * level : 2], tree[2 * level + 1 : 4 * level : 2])
            level //= 2

        def leaf(word: np.ndarray, at: np.ndarray) -> None:
            rank = self.ranks(symbols[at, word], symbols[after[at, word], word])
            tree[width + at, word] = np.where(rank == _NONE, _NONE, rank % _NONE * width + at)

        word = np.flatnonzero(tree[1] != _NONE)
        while word.size:
            best = tree[1, word]
            at = best % width
            gone = after[at, word]
            beyond = after[gone, word]
            symbols[at, word] = self.merged[best // width]
            symbols[gone, word] = -1
            after[at, word] = beyond
            before[beyond, word] = at
            previous = np.where(before[at, word] < 0, at, before[at, word])
            tree[width + gone, word] = _NONE
            leaf(word, at)
            leaf(word, previous)
            changed = [(width + x) // 2 for x in (at, gone, previous)]
            while changed[0][0]:
                for node in changed:
                    tree[node, word] = np.minimum(tree[2 * node, word], tree[2 * node + 1, word])
                changed = [node // 2 for node in changed]
            word = word[tree[1, word] != _NONE]
        left = symbols[:-1].T
        return left[left >= 0], (left >= 0).sum(1)


def _stretches(text: str) -> list[str]:
    """Cut a text before each space that a visible character follows."""
    if _LOOSE_SPACE(text):
        return _BEFORE_WORD(text)
    first, *rest = text.split(" ")
    return [first, *[" " + r for r in rest]]


def _gather(start: np.ndarray, length: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]`` on end."""
    ends = np.cumsum(length)
    return values[np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    """Encodes texts; remembers the tokens of the stretches it has met.

    A text is cut before every space that a visible character follows. No word of
    the split pattern crosses such a place, so each stretch can be encoded alone.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.find = regex.compile(WORDS).findall
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None
        self.forget()

    def forget(self) -> None:
        self.known = {text: i for i, text in enumerate(self.vocabulary.special)}
        self.ids = np.array([*self.vocabulary.special.values()], np.int64)
        self.length = np.ones(len(self.known), np.int64)
        self.start = np.arange(len(self.known))

    def split(self, text: str) -> list[str]:
        """The stretches of a text; strings of special tokens are stretches of their own."""
        if self.special is None or not any(s in text for s in self.vocabulary.special):
            return _stretches(text)
        found: list[str] = []
        for part in self.special.split(text):
            found += [part] if part in self.vocabulary.special else _stretches(part)
        return found

    def learn(self, stretches: list[str]) -> None:
        """Encode new stretches by way of their distinct words."""
        split = [self.find(s) for s in stretches]
        code: dict[str, int] = {}
        order = [code.setdefault(w, len(code)) for words in split for w in words]
        ids, length = self.vocabulary.encode_words([*code])
        at = np.array(order, np.int64)
        flat = _gather((np.cumsum(length) - length)[at], length[at], ids)
        total = np.concatenate(([0], np.cumsum(length[at])))
        ends = total[np.cumsum([0, *map(len, split)])]
        self.known.update(zip(stretches, range(len(self.known), len(self.known) + len(stretches)), strict=True))
        self.start = np.concatenate([self.start, len(self.ids) + ends[:-1]])
        self.length = np.concatenate([self.length, np.diff(ends)])
        self.ids = np.concatenate([self.ids, flat])

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts on end, and the number of tokens of each text."""
        split = [self.split(t) for t in texts]
        stretches = [s for part in split for s in part]
        if len(self.known) > _REMEMBERED:
            self.forget()
        if new := [*set(stretches).difference(self.known)]:
            self.learn(new)
        code = np.fromiter(map(self.known.__getitem__, stretches), np.int64, len(stretches))
        length = self.length[code]
        total = np.concatenate(([0], np.cumsum(length)))
        ends = np.cumsum([0, *map(len, split)])
        return _gather(self.start[code], length, self.ids), np.diff(total[ends])


def encode(docs: DataFrame, folder: str | None = None, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Replace the column ``text`` by ``token_ids``, the BPE tokens of each whole text.

    Null and empty texts give an empty list. Strings of special tokens inside a
    text become those tokens. Rows are independent, so repeated rows stay repeated.
    """
    data = docs.sparkSession.sparkContext.broadcast(model_bytes(VOCABULARY, folder))

    def start() -> Callable[[list[str]], list[pa.Array]]:
        encoder = Encoder(Vocabulary(data.value))

        def work(texts: list[str]) -> list[pa.Array]:
            ids, counts = encoder(texts)
            offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))]

        return work

    return map_texts(docs, text, start, "token_ids array<int>", limit=_PIECE, keep_text=keep_text)


def decode(encoded: DataFrame, folder: str | None = None, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``: the bytes of all tokens on end, read as UTF-8.

    Bytes that are no valid UTF-8 become U+FFFD. A null or empty list gives "". An
    existing column of that name is replaced.
    """
    encoded = encoded.drop(text)
    data = encoded.sparkSession.sparkContext.broadcast(model_bytes(VOCABULARY, folder))
    schema = StructType([*encoded.schema.fields, StructField(text, StringType())])

    def run(batches):
        v = Vocabulary(data.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                column = part.column(ids)
                flat = column.flatten().to_numpy(zero_copy_only=False)
                counts = np.array([0 if x is None else x for x in column.value_lengths().to_pylist()], np.int64)
                length = v.token_length[flat]
                joined = _gather(v.token_start[flat], length, v.token_bytes).tobytes()
                at = np.concatenate(([0], np.cumsum(length)))[np.concatenate(([0], np.cumsum(counts)))].tolist()
                texts = [joined[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(run, schema)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids and digest of the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = decode(encode(docs))
    return both.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
