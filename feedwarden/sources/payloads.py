"""Candidate extraction from landed feed documents (one row per fetch attempt).

Each extractor turns a whole document into an ordered array of candidate
strings with array and regex functions, then ``posexplode`` numbers them, so
a document is never split across tasks and no window is needed for ``pos``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwarden.functions.ipv4 import LEN, QUAD
from feedwarden.functions.joins import bounded_broadcast
from feedwarden.functions.text import body_lines, strip_ws

CATALOGUE_ROWS = 10_000
CANDIDATE_COLUMNS = ["payload_id", "source", "pos", "candidate"]
DEFAULT_LINK_PREFIX = "https://download.example.net"


def _lines_without_terminator(body: Column) -> Column:
    """Lines of a text document, none if it is empty; a final line feed does not start a line."""
    lines = body_lines(F.regexp_replace(body, r"\n\z", ""))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(lines)


def with_extractor(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """Payloads with the extractor that applies to their attempt, and the source's JSON key."""
    cat = bounded_broadcast(
        sources.select("source", "extractor", "backup_extractor", "json_field", "primary_url"), CATALOGUE_ROWS
    )
    p = payloads.join(cat, "source")
    used = F.when(F.col("attempt") == 0, F.col("extractor")).when(
        F.col("attempt") == 1, F.col("backup_extractor")
    )
    return p.withColumn("used_extractor", used)


def _explode(df: DataFrame, arr: Column) -> DataFrame:
    return df.select(
        "payload_id", "run_id", "source", "attempt", F.posexplode(arr).alias("_i", "candidate")
    ).select("payload_id", "run_id", "source", "attempt", (F.col("_i") + 1).cast("int").alias("pos"), "candidate")


def hosts_array(body: Column) -> Column:
    """Every quad in the text, leftmost first, with no word boundaries."""
    return F.regexp_extract_all(body, F.lit(QUAD), 0)


def cidrs_array(body: Column) -> Column:
    """Every quad immediately followed by a slash and a one- or two-digit length."""
    return F.regexp_extract_all(body, F.lit(QUAD + LEN), 0)


def extract_hosts(p: DataFrame) -> DataFrame:
    """Quad matches of host-list documents (positions in document order)."""
    return _explode(p, hosts_array(F.col("body")))


def extract_cidrs(p: DataFrame) -> DataFrame:
    """Quad/length matches of range-list documents."""
    return _explode(p, cidrs_array(F.col("body")))


def extract_plain(p: DataFrame) -> DataFrame:
    """Every line of a plain list document, unchanged."""
    return _explode(p, _lines_without_terminator(F.col("body")))


def extract_csv_first_column(p: DataFrame) -> DataFrame:
    """First comma field of each line that begins with a quad; pos is the line number."""
    lines = p.select(
        "payload_id", "run_id", "source", "attempt", F.posexplode(body_lines(F.col("body"))).alias("_i", "_l")
    )
    field = F.substring_index(F.col("_l"), ",", 1)
    return lines.where(field.rlike("^" + QUAD)).select(
        "payload_id", "run_id", "source", "attempt", (F.col("_i") + 1).cast("int").alias("pos"), field.alias("candidate")
    )


def registry_dump_array(body: Column) -> Column:
    """Quads with optional length from field 1, and field 2 when it starts with a digit."""
    pattern = F.lit(QUAD + "(" + LEN + ")?")

    def per_line(line: Column) -> Column:
        fields = F.split(line, ";", -1)
        f1 = F.coalesce(F.get(fields, 0), F.lit(""))
        f2 = F.coalesce(F.get(fields, 1), F.lit(""))
        second = F.when(f2.rlike("^[0-9]"), F.regexp_extract_all(f2, pattern, 0)).otherwise(
            F.array().cast("array<string>")
        )
        return F.concat(F.regexp_extract_all(f1, pattern, 0), second)

    return F.flatten(F.transform(body_lines(body), per_line))


def extract_registry_dump(p: DataFrame) -> DataFrame:
    return _explode(p, registry_dump_array(F.col("body")))


def _nothing() -> Column:
    return F.array().cast("array<string>")


def _object_field(elements: Column, kinds: Column, key: Column) -> Column:
    """Non-null values under ``key`` of the elements that are JSON objects, in order.

    ``elements`` holds their text, and ``kinds`` the same elements as variants, which tell an object from
    a string that looks like one.
    """
    both = F.arrays_zip(elements.alias("text"), kinds.alias("value"))
    objects = F.filter(both, lambda e: F.schema_of_variant(e["value"]).startswith("OBJECT"))
    maps = F.transform(objects, lambda e: F.from_json(e["text"], T.MapType(T.StringType(), T.StringType())))
    return F.filter(F.transform(maps, lambda m: F.try_element_at(m, key)), lambda v: v.isNotNull())


def _complete_json(body: Column, opening: str) -> Column:
    """True when the trimmed document is one complete JSON value that starts with ``opening``."""
    closing = {"{": "}", "[": "]"}[opening]
    t = strip_ws(body)
    # Followed by a second element, one complete value makes an array of two.
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2
    return t.startswith(opening) & t.endswith(closing) & F.coalesce(alone, F.lit(False))


def json_prefixes_array(body: Column, key: Column) -> Column:
    """Values of ``key`` in the objects of the top-level ``prefixes`` array."""
    texts = F.from_json(body, "prefixes array<string>")["prefixes"]
    kinds = F.from_json(body, "prefixes array<variant>")["prefixes"]
    return F.coalesce(F.when(_complete_json(body, "{"), _object_field(texts, kinds, key)), _nothing())


def json_records_array(body: Column, key: Column) -> Column:
    """Values of ``key`` in a top-level array of objects, or in a top-level object's values."""
    items = (F.from_json(body, f"array<{t}>") for t in ("string", "variant"))
    values = (F.map_values(F.from_json(body, f"map<string,{t}>")) for t in ("string", "variant"))
    found = F.when(_complete_json(body, "["), _object_field(*items, key)).when(_complete_json(body, "{"), _object_field(*values, key))
    return F.coalesce(found, _nothing())


def extract_json_prefixes(p: DataFrame) -> DataFrame:
    return _explode(p, json_prefixes_array(F.col("body"), F.col("json_field")))


def extract_json_records(p: DataFrame) -> DataFrame:
    return _explode(p, json_records_array(F.col("body"), F.col("json_field")))


def json_scrape_array(body: Column, key: Column) -> Column:
    """Quoted values of ``"key": "..."`` at any depth, line by line; tolerant of truncation."""
    pattern = F.concat(F.lit('"\\Q'), key, F.lit('\\E":\\s*"([^"]*)"'))
    values = F.flatten(F.transform(body_lines(body), lambda l: F.regexp_extract_all(l, pattern, 1)))
    values = F.filter(values, lambda v: v != "")
    return F.when(key == "ip", F.filter(values, lambda v: v.rlike("^" + QUAD + "$"))).otherwise(values)


def extract_json_scrape(p: DataFrame) -> DataFrame:
    return _explode(p, json_scrape_array(F.col("body"), F.col("json_field")))


def follow_links(p: DataFrame, payloads: DataFrame, link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """Landing pages resolved to the document they link to, within the same fetch run.

    ``p`` is ``with_extractor`` output. The document is the same source's
    payload of that run whose url equals the link (latest fetch, then highest
    payload id).
    """
    pages = p.where(
        (F.col("attempt") == 0)
        & (F.col("extractor") == "follow_link")
        & (F.col("url") == F.col("primary_url"))
    )
    link_re = _regex_quote(link_prefix) + r'[^"\n]*\.json'
    link = F.regexp_extract(F.col("body"), link_re, 0)
    pages = pages.select(
        F.col("payload_id").alias("page_payload_id"),
        "run_id",
        "source",
        F.when(link != "", link).alias("link"),
    )
    docs = payloads.select(
        F.col("payload_id").alias("_doc"), F.col("run_id").alias("_run"), F.col("source").alias("_src"),
        F.col("url").alias("_url"), F.col("fetched_at").alias("_at"),
    )
    j = pages.join(
        docs,
        (pages.run_id == docs._run) & (pages.source == docs._src) & (pages.link == docs._url),
        "left",
    )
    return j.groupBy("page_payload_id", "run_id", "source", "link").agg(
        F.max_by("_doc", F.struct("_at", "_doc")).alias("doc_payload_id")
    )


def _regex_quote(text: str) -> str:
    return "\\Q" + text + "\\E"


def extractor_candidates(
    p: DataFrame, payloads: DataFrame, link_prefix: str = DEFAULT_LINK_PREFIX, scrape_json: bool = False
) -> DataFrame:
    """Candidates of every payload under the extractor its attempt uses.

    Linked range documents are attributed to their landing page's run and
    source and extracted with the range-list extractor. With ``scrape_json`` JSON documents
    are searched as text, so truncated ones give the values before the cut. Columns:
    payload_id, run_id, source, attempt, pos, candidate.
    """
    body = p.where(F.col("body").isNotNull())
    by = {
        "plain": extract_plain,
        "hosts": extract_hosts,
        "cidrs": extract_cidrs,
        "json_prefixes": extract_json_scrape if scrape_json else extract_json_prefixes,
        "json_records": extract_json_scrape if scrape_json else extract_json_records,
        "registry_dump": extract_registry_dump,
        "csv_first_column": extract_csv_first_column,
    }
    parts = [fn(body.where(F.col("used_extractor") == name)) for name, fn in by.items()]
    links = follow_links(p, payloads, link_prefix).where(F.col("doc_payload_id").isNotNull())
    docs = body.select("payload_id", "body").join(
        links.select(F.col("doc_payload_id").alias("payload_id"), F.col("run_id").alias("_run"), F.col("source").alias("_src")),
        "payload_id",
    ).select("payload_id", F.col("_run").alias("run_id"), F.col("_src").alias("source"), F.lit(0).alias("attempt"), "body")
    parts.append(extract_cidrs(docs))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
