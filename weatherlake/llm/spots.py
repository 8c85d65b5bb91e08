"""Document fingerprints from spots: chains of content words that follow common words.

Common words (anchors) are spread evenly through prose and rare in page
furniture, so the content words right after them tell texts apart.  Each anchor
gives one signature, the hash of the next three content words; a fingerprint is
the set of a text's signatures.  Where no anchor came for some words, as in tables,
code and other languages, every word gives a signature until the next anchor.
Fingerprints are compared by the Jaccard similarity of these sets.  To find
similar documents, sets are partitioned by their length, so that only those whose
lengths allow the least similarity of interest can meet.

Everything is an expression of DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.tables import keep, let, read_table

# Frequent function words of English, German, French and Spanish.
ANCHORS = ("the of and to in is that it for on was be as with by this are at from have "
           "der die und das den von zu mit sich des auf ist im dem nicht ein eine als auch "
           "le la les et un une du que qui dans est pour pas par sur au avec "
           "el los las y en del se con por para su lo al de a").split()
CHAIN = 3
GAP = 12       # content words after an anchor that need no signatures of their own


def spots(text: Column) -> Column:
    """The sorted distinct signatures of a text; the start of the text counts as an anchor."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    # an anchor becomes a mark on the word behind it
    marked = F.regexp_replace(F.concat(F.lit(f" {ANCHORS[0]} "), plain, F.lit(" ")),
                              f"(?<= )(?:{'|'.join(ANCHORS)}) +", "+")
    words = F.filter(F.split(marked, " +"), lambda w: w != "")

    def places(ws: Column) -> Column:
        after = F.filter(F.sequence(F.lit(1), F.size(ws)), lambda i: F.startswith(F.element_at(ws, i), F.lit("+")))
        return let(after, lambda at: F.concat(at, unmarked(at, F.size(ws))))

    def unmarked(at: Column, n: Column) -> Column:
        """The places more than GAP words behind the last anchor; in a text without any, all but the first."""
        gap = F.when(F.size(at) > 1, GAP).otherwise(1)
        ends = F.concat(F.slice(at, F.lit(2), F.size(at)), F.array(n + 1))
        return F.flatten(F.filter(F.zip_with(at, ends, lambda a, end: F.when(
            end - a > gap, F.sequence(a + gap, end - 1))), lambda x: x.isNotNull()))

    chains = let(words, lambda ws: F.transform(places(ws), lambda i: F.hash(F.slice(ws, i, CHAIN))))
    return F.sort_array(F.array_distinct(chains))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def similar_fingerprints(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of different fingerprints that are at least ``least`` alike: ``a``, ``b``, ``likeness``.

    ``a`` and ``b`` are the least ``doc_id`` with either fingerprint, so copies of a
    text, however many, take part once; documents without an id are left out.

    Lengths are partitioned so that similar sets lie in the same or in
    neighbouring partitions.  Two sets that are alike enough share one of their
    rarest signatures: each set is looked up under as many of these as it could
    miss from a similar one, and one more.  Pairs are then confirmed on full sets.
    """
    sets = keep(docs.where("doc_id is not null").select("doc_id", spots(F.col("text")).alias("own"))
                .groupBy("own").agg(F.min("doc_id").alias("doc_id")))
    size = F.size("own")
    spread = sets.select("doc_id", size.alias("n"), F.explode("own").alias("spot"))
    rarity = spread.groupBy("spot").agg(F.count("*").alias("held"))
    ranked = (spread.join(rarity, "spot").groupBy("doc_id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("held", "spot"))).alias("spots")))
    must = (F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1).cast("int")
    level = F.floor(F.log(F.col("n").cast("double")) / -math.log(least) + 1e-9)
    keys = (ranked.select("doc_id", "n", level.alias("level"), F.explode(F.slice("spots", F.lit(1), must)).alias("s"))
            .select("doc_id", "n", "level", "s.spot"))
    # the shorter set also looks into the next partition of longer ones
    short = keys.withColumn("level", F.explode(F.array("level", F.col("level") + 1))).select(
        F.col("doc_id").alias("a"), F.col("n").alias("n_a"), "level", "spot")
    long = keys.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), "level", "spot")
    pairs = (short.join(long, ["level", "spot"])
             .where((F.struct("n_a", "a") < F.struct("n_b", "b")) & (F.col("n_a") >= F.col("n_b") * least - 1e-9))
             .select("a", "b").distinct())
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("own").alias(f"own_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", likeness(F.col("own_a"), F.col("own_b")).alias("likeness"))
            .where(F.col("likeness") >= least))


def as_text(signatures: Column) -> Column:
    """A signature set as one string of hexadecimal numbers."""
    return F.array_join(F.transform(signatures, lambda s: F.hex(
        s.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)))), " ")


def _followers(keys: DataFrame) -> DataFrame:
    """The key that follows each key in ascending order, after the last the first.

    Keys are sorted in ranges and numbered within them; only the first and last
    number of each range are brought together.
    """
    placed = keep(keys.distinct().orderBy("id", "text_hash")
                  .withColumn("place", F.monotonically_increasing_id()))
    ranges = placed.groupBy(F.shiftright("place", 33)).agg(
        F.min("place").alias("first"), F.max("place").alias("last")).orderBy("first").collect()
    jumps = [(r["last"], ranges[(i + 1) % len(ranges)]["first"]) for i, r in enumerate(ranges)]
    jumps = keys.sparkSession.createDataFrame(jumps, "place bigint, jump bigint")
    after = placed.join(F.broadcast(jumps), "place", "left").select(
        F.coalesce("jump", F.col("place") + 1).alias("place"), F.col("id").alias("before_id"),
        F.col("text_hash").alias("before_hash"), F.col("n_chars").alias("before_chars"))
    return placed.join(after, "place").select("id", "text_hash", "before_id", "before_hash", "before_chars")


def half_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and the same text with its second half replaced.

    The last floor(n/2) of a text's n characters give way to as many from the
    start of the next document in ascending ``doc_id`` (or all it has); the last
    document is followed by the first.  Returns ``doc_id``, ``n_chars``,
    ``edited`` (the text), the signature sets ``own``, ``edited_own`` and ``next``.

    Null counts as an empty text, which has the one signature of a bare start.
    A null ``doc_id`` sorts first and equal ids sort by a hash of their texts;
    rows that repeat both are one document and each gets its result.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    text, n_chars = F.coalesce("text", F.lit("")), F.length("text")
    # both joins below read exactly these columns, so the texts are shuffled once for the two
    docs = docs.select(F.struct("doc_id").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    after = _followers(docs.select("id", "text_hash", n_chars.alias("n_chars")))
    key = ["id", "text_hash"]
    lent = (docs.join(after, key)
            .select(F.col("before_id").alias("id"), F.col("before_hash").alias("text_hash"),
                    F.substring(F.col("text"), F.lit(1), F.floor(F.col("before_chars") / 2).cast("int"))
                    .alias("lent"), spots(F.col("text")).alias("next"))
            .groupBy(*key).agg(F.first("lent").alias("lent"), F.first("next").alias("next")))
    kept = F.substring(F.col("text"), F.lit(1), (n_chars - F.floor(n_chars / 2)).cast("int"))
    edited = docs.join(lent, key).select(
        F.col("id.doc_id").alias("doc_id"), n_chars.cast("bigint").alias("n_chars"),
        spots(F.col("text")).alias("own"), "next", F.concat(kept, F.col("lent")).alias("edited"))
    return edited.withColumn("edited_own", spots(F.col("edited")))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they hold against edits and neighbours."""
    found = half_edited(read_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited_own")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited_own")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
