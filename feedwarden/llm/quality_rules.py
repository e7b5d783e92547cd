"""Keep or drop documents by rules, cheapest decisive rule first.

Each rule looks at one text and either rejects it or not. A document is dropped by
the first rule that rejects it, and the rules after it never run. How often a rule
rejects and how long it takes are measured on a sample of the documents, and the
rules are then ordered by rejections per second. The order changes only the cost:
a document is kept if and only if no rule rejects it.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.batches import map_texts
from feedwarden.sources.tables import read_table

WHITE_SPACE = " \t\n\r\v\f"
SYMBOLS = "#*$%&|<>"
SAMPLE_DOCUMENTS = 500  # documents on which the rules are timed

BASE_COLUMNS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean"
)


class Text:
    """One text and the measures the rules share, each worked out when first asked for."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()  # bytes split at ASCII white space only

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]

    @cached_property
    def repeated_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words inside a window of three words that the text has twice or more."""
        w = self.words
        windows = [*zip(w, w[1:], w[2:], strict=False)]
        if len(set(windows)) == len(windows):
            return 0
        count, total, counted = Counter(windows), 0, 0
        for i, window in enumerate(windows):
            if count[window] > 1:
                total += i + 3 - max(i, counted)
                counted = i + 3
        return total


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Text], bool]


# Limits are wide: they describe texts that are no prose at all, in any of the languages.
RULES = (
    Rule("symbols", lambda t: t.symbols > 0.2 * len(t.words)),
    Rule("shouting", lambda t: 2 * t.text.count("!") > len(t.words)),
    Rule("capitals", lambda t: 10 * sum(map(str.isupper, t.text)) > 6 * t.word_chars),
    Rule("repeated lines", lambda t: 2 * t.repeated_lines > len(t.lines)),
    Rule("few distinct words", lambda t: 20 * len(set(t.words)) < min(len(t.words), 1000)),
    Rule("word length", lambda t: not 2 * len(t.words) <= t.word_chars <= 20 * len(t.words)),
)


def order_rules(rules: tuple[Rule, ...], sample: list[str]) -> list[Rule]:
    """The rules by rejections per second on ``sample``, highest first."""
    score = {}
    for rule in rules:
        fresh = [Text(t) for t in sample]  # nothing shared, so each rule bears its whole cost
        began = time.perf_counter()
        rejected = sum(map(rule.rejects, fresh))
        score[rule.name] = rejected / max(time.perf_counter() - began, 1e-9)
    return sorted(rules, key=lambda r: -score[r.name])


def apply_rules(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_size: int = SAMPLE_DOCUMENTS, text: str = "text"
) -> DataFrame:
    """Replace the column ``text`` by its base measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    three-word windows. Such a document is dropped without running ``rules``. Null
    and empty texts have no words and so fail. Each row is judged by itself.
    """
    sample = [r[0] or "" for r in docs.select(text).limit(sample_size).collect()]
    ordered = order_rules(rules, sample)

    def judge(value: str) -> tuple:
        t = Text(value)
        n = len(t.words)
        failed = n < 50 or 100 * t.repeated_words > 50 * n
        kept = not failed and not any(rule.rejects(t) for rule in ordered)
        return n, t.word_chars, t.symbols, t.repeated_lines, t.repeated_words, failed, kept

    def work(texts: list[str]) -> list[pa.Array]:
        columns = zip(*map(judge, texts), strict=True)
        return [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 5 + [pa.bool_()] * 2, strict=True)]

    return map_texts(docs, text, lambda: work, BASE_COLUMNS)


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the base measures and whether the rules keep it."""
    return apply_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"))
