"""Mix document sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight; taking
documents of a source in key order is a weighted sample without replacement
(Efraimidis and Spirakis, 2006).  A source whose target exceeds its size is
first taken whole as often as it fits; only the rest is sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
KEY_BINS = 2 ** 16
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def quality_weight(text: Column) -> Column:
    """Between 0.1 and 1: lower for texts with many characters other than letters, digits, space and stops."""
    text = F.coalesce(text, F.lit(""))
    odd = F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]"))
    return F.greatest(F.lit(0.1), 1 - 5 * odd / F.greatest(F.length(text), F.lit(1)))


def sampling_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """An exponential variate with rate ``weight``, fixed by the document's id and the seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
    return -F.log(uniform) / weight


def source_targets(sizes: DataFrame, weights=(5.0, 2.0, 1.0), share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size``.

    Sources in code-point order (null last) carry ``weights`` in turn and share
    ``share`` times all words.  A target stops at ``max_epochs`` times the
    source's size and the excess goes to the others by weight.  That is one
    common level L with target = min(cap, L * weight): sorted by cap / weight,
    the capped sources are a prefix, so running sums give L directly.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    table = (sizes
             .withColumn("weight", F.element_at(turn, (F.row_number().over(by_name) - 1) % len(weights) + 1))
             .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
             .withColumn("ratio", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    ascending = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = ascending.rowsBetween(Window.unboundedPreceding, -1)
    onwards = ascending.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.lit(float(share)) * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards))
    table = table.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"]
    return (table.withColumn("target", F.least("cap", F.coalesce(reached, F.lit(float("inf"))) * F.col("weight")))
            .select("source", "source_size", "target"))


def key_bin(key: Column) -> Column:
    """Ordered bins of keys; with quality weights from 0.1 to 1, none holds more than one in ten thousand of a source's documents."""
    return F.floor(key / (1 + key) * KEY_BINS)


def sampling_plan(measured: DataFrame, **targets) -> DataFrame:
    """One row per source: its target, whole epochs, and the key where fractional selection stops.

    ``measured`` has ``source, doc_id, size, key``.  Words are summed per source
    and key bin first; only the documents of the one bin in which the running sum
    passes the budget are sorted, so a source holding most rows is never ordered
    in one task.  The document on the edge is taken if that comes nearer the target.
    """
    bins = stored(measured.withColumn("bin", key_bin(F.col("key")))
                  .groupBy("source", "bin").agg(F.sum("size").alias("words")))
    plan = (source_targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")), **targets)
            .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                        .otherwise(0))
            .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    running = Window.partitionBy("source").orderBy("bin")
    edge = (bins.withColumn("upto", F.sum("words").over(running)).alias("b")
            .join(plan.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source")))
            .where(F.col("upto") > F.col("rest"))
            .groupBy("p.source", "source_size", "target", "epochs", "rest")
            .agg(F.min(F.struct("bin", (F.col("upto") - F.col("words")).alias("before"))).alias("edge")))
    edge = stored(edge.select("source", "rest", "edge.bin", "edge.before"))
    in_edge = (measured.withColumn("bin", key_bin(F.col("key"))).alias("m")
               .join(F.broadcast(edge).alias("e") if edge.count() <= BROADCAST_SOURCES else edge.alias("e"),
                     F.col("m.source").eqNullSafe(F.col("e.source")) & (F.col("m.bin") == F.col("e.bin")))
               .select("m.source", "doc_id", "size", "key", "rest", "before"))
    order = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    last = (in_edge.withColumn("upto", F.col("before") + F.sum("size").over(order))
            .where(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
            .groupBy("source").agg(F.max(F.struct("key", "doc_id")).alias("last"), F.first("before").alias("_before")))
    # Without a document of the edge bin within the budget, selection stops before that bin.
    stops = edge.alias("e").join(last.alias("l"), F.col("e.source").eqNullSafe(F.col("l.source")), "left").select(
        "e.source", "e.bin", "l.last")
    return (plan.alias("p").join(stops.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")), "left")
            .select("p.source", "source_size", "target", "epochs", F.col("s.bin").alias("edge_bin"), "last"))


def mix_sources(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """``docs`` with a column ``mix``: size, source_size, target, times (how often the mix takes the row).

    ``docs`` needs ``doc_id, text, source``; all its columns are kept, and one named ``mix`` is replaced.
    Null and wordless texts have size 0 and follow their source without adding words.  A null source is a
    source of its own.  Repeated rows share a key and are taken or left together.  An empty table stays empty.
    The result depends on the rows and the seed only.
    """
    size = word_count(F.col("text"))
    key = sampling_key(F.col("doc_id"), quality_weight(F.col("text")), seed)
    measured = stored(docs.select("source", "doc_id", size.alias("size"), key.alias("key")))
    plan = stored(sampling_plan(measured, **targets))
    small = plan.count() <= BROADCAST_SOURCES
    keyed = docs.withColumn("mix", F.struct(size.alias("size"), key.alias("key"))).alias("d")
    rows = keyed.join((F.broadcast(plan) if small else plan).alias("p"),
                      F.col("d.source").eqNullSafe(F.col("p.source")))
    bin_ = key_bin(F.col("d.mix.key"))
    place = F.struct(F.col("d.mix.key").alias("key"), F.col("d.doc_id").alias("doc_id"))
    chosen = (bin_ < F.col("p.edge_bin")) | ((bin_ == F.col("p.edge_bin")) & F.coalesce(
        place <= F.col("p.last"), F.lit(False)))
    times = F.col("p.epochs") + F.coalesce(chosen, F.lit(False)).cast("long")
    mix = F.struct(F.col("d.mix.size").alias("size"), F.col("p.source_size").alias("source_size"),
                   F.col("p.target").alias("target"), times.cast("long").alias("times"))
    return rows.select(*[F.col(f"d.`{c}`") for c in docs.columns if c != "mix"], mix.alias("mix"))


def mixed_rows(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mix_sources` takes it, with the columns of ``docs``."""
    kept = docs.withColumnRenamed("mix", "mix, as given")
    taken = mix_sources(kept, seed, **targets).where(F.col("mix.times") > 0)
    return (taken.withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.times").cast("int"))))
            .drop("mix").withColumnRenamed("mix, as given", "mix").select(*docs.columns))
