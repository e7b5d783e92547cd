"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis-Spirakis), so better documents tend to come first in their source. A
source whose target exceeds its size is first repeated whole (complete epochs); what
remains of the target is filled with documents in key order while their running sum
of words fits.

Running sums are worked out per slice of the sorted documents and shifted by the sums of the
slices before. Spark cuts the slices at sampled quantiles, so a source of any size and any
distribution of weights is spread evenly over the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwarden.functions.joins import DEFAULT_BROADCAST_ROWS
from feedwarden.llm import quality_model
from feedwarden.sources.tables import read_table
from feedwarden.storage import materialize

WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in code-point order, repeating
SHARE = 1.5  # words of the mix over words of all documents
MOST_EPOCHS = 2.0
LEAST_WEIGHT = 0.05  # quality weight of the worst documents
FILL_ROUNDS = 3  # times the rest of a budget is offered to the documents not yet taken


def n_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def plain_share(text: Column) -> Column:
    """Share of a text's characters that are no symbols, 0 for an empty text."""
    signs = "#*$%&|<>!{}[]=~^_"
    return F.coalesce(F.length(F.translate(text, signs, "")) / F.nullif(F.length(text), F.lit(0)), F.lit(0.0))


def source_targets(
    sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_EPOCHS
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources share ``share`` times all words by weight. A target stops at ``most`` times
    the size of its source, and the excess is shared again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    rest, open_sources, target = share * sum(sizes.values()), list(order), {}
    while open_sources:
        unit = rest / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if unit * weight[s] > most * sizes[s]]
        for s in full or open_sources:
            target[s] = most * sizes[s] if full else unit * weight[s]
        rest -= sum(target[s] for s in full)
        open_sources = [s for s in open_sources if s not in target]
    return target


def mix_sources(docs: DataFrame, seed: int = 0, quality: str | None = None, **targets) -> DataFrame:
    """How much of each document the mix takes.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words
    to take from the source), ``repeats`` (times the document is taken) and ``taken``
    (``repeats`` x ``size``). Documents are taken whole. The draw depends only on
    ``seed``, ``doc_id`` and the text, so reruns agree. A null source is a source of its
    own, after all others. Documents without words are taken once per complete epoch.

    ``quality`` names a column with the quality of each document, 0 to 1 (null: 0), which counts in tenths.
    Without it, texts with fewer symbols count as better.
    """
    unit = (F.xxhash64("doc_id", F.xxhash64("text"), F.lit(seed)).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    weight = F.greatest(F.lit(LEAST_WEIGHT), F.round(quality, 1) if quality else plain_share(F.col("text")))
    keyed = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), (-F.log(unit) / weight).alias("key"))
    keyed = materialize(keyed, "document-sizes")
    # One row per source: a catalogue, whatever the number of documents.
    sources = keyed.groupBy("source").agg(F.sum("size")).collect()
    sizes = {r[0]: r[1] for r in sources}
    target = source_targets(sizes, **targets)
    plan = [(r[0], r[1], float(target[r[0]]), int(target[r[0]] // r[1]) if r[1] else 0) for r in sources]
    catalogue = docs.sparkSession.createDataFrame(plan, "name string, source_size bigint, target double, epochs int")
    few = len(plan) <= DEFAULT_BROADCAST_ROWS
    n_slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = keyed.repartitionByRange(n_slices, "source", "key", "doc_id").withColumn("slice", F.spark_partition_id())
    planned = sliced.join(F.broadcast(catalogue) if few else catalogue, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    budget = F.col("target") - F.col("epochs") * F.col("source_size")
    rest = planned.select("*", budget.alias("left"), F.lit(0).alias("extra"))
    for _ in range(FILL_ROUNDS):
        rest = _fill(rest, few)
    repeats = F.col("epochs") + F.col("extra")
    return rest.select("doc_id", "source", "size", "source_size", "target", repeats.alias("repeats"), (repeats * F.col("size")).alias("taken"))


def _fill(rows: DataFrame, few_sources: bool) -> DataFrame:
    """Take documents in key order while their running sum stays within ``left``.

    Documents already taken, or larger than what is left, do not count. What each source has
    used is broadcast if there are ``few_sources``.
    """
    rows = rows.withColumn("offer", F.when((F.col("extra") == 0) & (F.col("size") <= F.col("left")), F.col("size")).otherwise(0))
    rows = materialize(rows, "mix-round")
    by_slice = rows.groupBy("source", "slice").agg(F.sum("offer").alias("sum"))
    before = by_slice.select(
        F.col("source").alias("_source"),
        F.col("slice").alias("_slice"),
        (F.sum("sum").over(Window.partitionBy("source").orderBy("slice")) - F.col("sum")).alias("before"),
    )
    order = Window.partitionBy("source", "slice").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("within", F.sum("offer").over(order))
    summed = summed.join(before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
    fits = (F.col("offer") > 0) & (F.col("before") + F.col("within") <= F.col("left"))
    taken = summed.withColumn("extra", F.when(fits, 1).otherwise(F.col("extra"))).withColumn("now", F.when(fits, F.col("size")).otherwise(0))
    used = taken.groupBy(F.col("source").alias("_s")).agg(F.sum("now").alias("used"))
    taken = taken.drop("_source", "_slice", "before", "within", "offer", "now")
    return taken.join(F.broadcast(used) if few_sources else used, F.col("source").eqNullSafe(F.col("_s"))).withColumn("left", F.col("left") - F.col("used")).drop("_s", "used")


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` with each row as often as ``mix`` takes its ``doc_id``, perhaps never."""
    times = mix.groupBy(F.col("doc_id").alias("_doc")).agg(F.max("repeats").alias("_times")).where("_times > 0")
    joined = docs.join(times, F.col("doc_id").eqNullSafe(F.col("_doc")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, better ones by the quality classifier first."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    net = quality_model.train_on(docs, read_table(spark, data_dir, "labels"))
    return mix_sources(quality_model.score(docs, net, keep_text=True), quality="quality_score")
