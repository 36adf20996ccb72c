"""Fingerprints of texts whose likeness follows edit distance: Order MinHash.

Equal k-mers of a text are told apart by their occurrence number.  For every
position of the fingerprint, the k-mers with the smallest hashes are selected,
put back into text order and hashed as a tuple, so both a changed word and a
changed order alter it (Marcais et al., 2019).  One hash per k-mer serves all
positions: its low bits say which position and slot the k-mer competes for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.storage import placed_in_order, stored

POSITIONS = 64
SPACE = r"[\x20\x09-\x0D]+"
KMER_WORDS = 3
BLANK = "...."


def following(ids: DataFrame) -> DataFrame:
    """``doc_id, next_id`` for distinct ids in ascending order; the first one follows the last."""
    placed = placed_in_order(ids.select("doc_id").distinct(), "doc_id")
    first = placed.groupBy("part").agg(F.min("doc_id").alias("first"))
    later = Window.orderBy("part").rowsBetween(1, Window.unboundedFollowing)
    starts = first.select("part", F.coalesce(F.min("first").over(later), F.min("first").over(Window.partitionBy()))
                          .alias("next_start"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return (placed.withColumn("inside", inside).join(F.broadcast(starts), "part")
            .select("doc_id", F.coalesce("inside", "next_start").alias("next_id")))


def kmer_hashes(text: Column) -> Column:
    """Hashes of all runs of three words; runs at the end of the text are shorter."""
    words = F.split(text, SPACE)
    hashes = words
    for skip in range(1, KMER_WORDS):
        hashes = F.zip_with(hashes, F.slice(words, skip + 1, F.size(words)), lambda a, b: F.xxhash64(a, b))
    return hashes


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct ``keys`` with ``fingerprint``, from rows with ``keys`` and ``kmers`` (array of hashes).

    Rows must already be partitioned by some of the keys; nothing is shuffled then.  Very long texts are
    streamed word by word.
    """
    rows = texts.select(*keys, F.posexplode("kmers").alias("pos", "kmer"))
    # Copies of a row have equal positions and so get equal numbers: dense_rank, not row_number.
    occurrence = F.dense_rank().over(Window.partitionBy(*keys, "kmer").orderBy("pos"))
    mixed = rows.select(*keys, "pos", F.xxhash64("kmer", occurrence).alias("h"))
    # 33 bits of hash above 30 bits of text position: the minimum carries its place in the text.
    packed = F.shiftleft(F.shiftrightunsigned("h", 31), 30).bitwiseOR(F.col("pos").cast("long"))
    slot = F.col("h").bitwiseAND(1)
    best = mixed.groupBy(*keys, F.shiftrightunsigned("h", 1).bitwiseAND(POSITIONS - 1).cast("int").alias("at")).agg(
        F.min(F.when(slot == 0, packed)).alias("a"), F.min(F.when(slot == 1, packed)).alias("b"))
    place = (1 << 30) - 1
    a, b = F.shiftrightunsigned("a", 30), F.shiftrightunsigned("b", 30)
    a_first = F.col("a").bitwiseAND(place) < F.col("b").bitwiseAND(place)
    pair = F.when(a_first, F.xxhash64(a, b, F.lit(0))).otherwise(F.xxhash64(a, b, F.lit(1)))
    code = F.lpad(F.lower(F.hex(pair.bitwiseAND(0xFFFF))), 4, "0")
    found = best.select(*keys, "at", code.alias("code")).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("at", "code"))).alias("codes"))
    every = F.transform(F.sequence(F.lit(0), F.lit(POSITIONS - 1)), lambda i: F.coalesce(F.col("codes")[i], F.lit(BLANK)))
    return found.select(*keys, F.array_join(every, "").alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of equal positions among those that hold a value in either fingerprint, 0 to 1."""
    at = F.sequence(F.lit(1), F.lit(POSITIONS * 4), F.lit(4))
    pairs = F.transform(at, lambda i: F.struct(F.col(a).substr(i, F.lit(4)).alias("x"), F.col(b).substr(i, F.lit(4)).alias("y")))
    held = F.filter(pairs, lambda p: (p["x"] != BLANK) | (p["y"] != BLANK))
    same = F.filter(held, lambda p: p["x"] == p["y"])
    return F.size(same) / F.greatest(F.size(held), F.lit(1))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a spliced copy of it, and compare them.

    The copy has its last half replaced by as many characters from the start of the next document in id order.
    Returns one row per ``doc_id``: n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next.  Null texts count as empty; all texts without words share one fingerprint.  Other columns are
    ignored, repeated rows give one row, and an empty table gives none.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"))
    links = following(docs)
    halves = docs.groupBy("doc_id").agg(F.floor(F.max(F.length(text)) / 2).alias("half"))
    links = stored(links.join(halves, "doc_id"))
    backwards = links.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("previous"), "half")
    own = texts.join(backwards, "doc_id")
    starts = own.select(F.col("previous").alias("doc_id"), F.col("text").substr(F.lit(1), F.col("half").cast("int")).alias("start"))
    n = F.length("text")
    both = own.join(starts, "doc_id").select(
        "doc_id", "previous", "text", n.cast("long").alias("n_chars"),
        F.concat(F.col("text").substr(F.lit(1), n - F.floor(n / 2).cast("int")), "start").alias("edited"))
    versions = both.select("doc_id", "previous", F.explode(F.array(
        F.struct(F.lit(0).alias("version"), F.col("text").alias("body")),
        F.struct(F.lit(1).alias("version"), F.col("edited").alias("body")))).alias("v")).select(
        "doc_id", "previous", "v.version", kmer_hashes(F.col("v.body")).alias("kmers"))
    prints = fingerprints(versions, ["doc_id", "previous", "version"])
    mine, nothing = F.col("version") == 0, F.lit(None).cast("string")
    # Each fingerprint goes to its own document and, as that of the next one, to the document before it.
    sent = prints.select(F.explode(F.array(
        F.struct("doc_id", F.when(mine, F.col("fingerprint")).alias("fingerprint"),
                 F.when(~mine, F.col("fingerprint")).alias("edited_fingerprint"), nothing.alias("next_fingerprint")),
        F.struct(F.col("previous").alias("doc_id"), nothing.alias("fingerprint"), nothing.alias("edited_fingerprint"),
                 F.when(mine, F.col("fingerprint")).alias("next_fingerprint")))).alias("s")).select("s.*")
    about = both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"]
    result = sent.unionByName(about, allowMissingColumns=True).groupBy("doc_id").agg(*[F.max(c).alias(c) for c in names])
    return result.select("doc_id", *names[:4], likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                         likeness("fingerprint", "next_fingerprint").alias("near_next"))
