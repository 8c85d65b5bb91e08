"""Finding benchmark passages in training documents by winnowed fingerprints.

A benchmark item is cut into windows of ten consecutive words; an item of fewer
words is one window.  A document holds an item if one of these windows occurs in
it.  Comparing all windows of all documents would be too much, so both sides keep
few fingerprints: the least hash of five-word grams in each window.  Equal windows
keep the same gram, hence every shared window is found, and each hit is then
extended to the full window and compared word by word.  A fingerprint brings the
few words around it along for that, so no text is shuffled.  A rough map of the
benchmark's fingerprints, of fixed size, spares most documents the winnowing: one
without any gram on the map cannot share a fingerprint.

Everything is an expression of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.tables import broadcast_if_small, keep, let, read_table, row_keys, split_off

WINDOW = 10
GRAM = 5
WANTED = 100_000     # most benchmark fingerprints that are broadcast; more are joined by a shuffle
POSITION_BITS = 28   # a fingerprint holds its position in the low bits
MAP_BITS = 19        # the rough map has 2**19 places
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column, lower: bool = True) -> Column:
    """The words of a text, A-Z lower-cased unless only their number matters; none for null."""
    text = F.coalesce(text, F.lit(""))
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER) if lower else text, SEPARATORS), "")


def grams(words: Column, size: int) -> Column:
    """Hash and position of each run of ``size`` words, packed in one number."""
    return F.transform(
        F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))
        .otherwise(F.array().cast("array<int>")),
        lambda i: F.shiftleft(F.xxhash64(F.slice(words, i + 1, size)), POSITION_BITS) + i)


def least_grams(found: Column) -> Column:
    """The least of the grams in each full window, once for each place."""
    inside = WINDOW - GRAM + 1
    return F.array_distinct(F.transform(
        F.when(F.size(found) >= inside, F.sequence(F.lit(1), F.size(found) - inside + 1))
        .otherwise(F.array().cast("array<int>")),
        lambda i: F.array_min(F.slice(found, i, inside))))


def fingerprints(words: Column, size: int, known: Column | None = None) -> Column:
    """Winnowed grams for windows of ``WINDOW`` words, all grams for a smaller ``size``.

    With ``known``, a rough map, those that are not on it are left out.
    """
    choose = least_grams if size == WINDOW else lambda found: found
    if known is None:
        return let(grams(words, GRAM if size == WINDOW else size), choose)

    def on_map(mark: Column) -> Column:
        first, second = _places(F.shiftright(mark, POSITION_BITS))
        return _marked(known, first) & _marked(known, second)
    return let(grams(words, GRAM if size == WINDOW else size), lambda found: F.when(
        F.exists(found, on_map), F.filter(choose(found), on_map)).otherwise(F.array().cast("array<bigint>")))


def _places(of: Column) -> tuple[Column, Column]:
    """The two places of a fingerprint's hash on the rough map."""
    return tuple(F.shiftright(of, n).bitwiseAND(F.lit((1 << MAP_BITS) - 1)).cast("int") for n in (0, 16))


def _marked(known: Column, place: Column) -> Column:
    return F.getbit(F.get(known, F.shiftright(place, 6)), place.bitwiseAND(F.lit(63))) == 1


def rough_map(wanted: DataFrame) -> Column:
    """A constant list of 64-bit numbers that has a bit set at both places of every ``hash``."""
    place = F.col("place")
    bits = (wanted.select(F.explode(F.array(*_places(F.col("hash")))).alias("place"))
            .groupBy(F.shiftright(place, 6).alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, place & 63))").alias("bits")))
    numbers = dict(bits.collect())
    return F.split(F.lit(",".join(str(numbers.get(i, 0)) for i in range(1 << MAP_BITS - 6))), ",").cast("array<bigint>")


def _located(table: DataFrame, side: str, words: Column, size: int, known: Column | None, *keys: str) -> DataFrame:
    """One row for each fingerprint: its hash and, as the struct ``side``, where it is and what is around it.

    ``at`` is its place in the text, and ``before`` how many of the words ``around`` precede it.
    """
    reach, mask = WINDOW - GRAM if size == WINDOW else 0, (1 << POSITION_BITS) - 1

    def with_words(all_words: Column) -> Column:
        def described(mark: Column) -> Column:
            at = mark.bitwiseAND(F.lit(mask)).cast("int")
            before = F.least(at, F.lit(reach))
            return F.struct(F.shiftright(mark, POSITION_BITS).alias("hash"), F.struct(
                at.alias("at"), before.alias("before"),
                F.slice(all_words, at - before + 1, before + size).alias("around")).alias(side))
        return F.transform(fingerprints(all_words, size, known), described)

    return table.select(*keys, F.inline(let(words, with_words)))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each document shares with the benchmark.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Returns a row per row of ``docs``: ``doc_id``, ``n_words``,
    ``items`` (the sorted ids, as strings, of items with a window in the
    document) and ``covered`` (the sorted places of the words inside such
    windows, from 0).

    Null, empty and wordless texts share nothing.  Repeated rows and items count
    each for themselves, an item without an id is left out of ``items`` though
    its words count, and other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    items = keep(benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                                  words_of(F.col("text")).alias("words"))
                 .where(F.size("words") > 0).distinct())
    short = [r[0] for r in items.select(F.size("words").alias("n")).where(F.col("n") < WINDOW)
             .distinct().collect()]

    hits = None
    for size in [WINDOW, *sorted(short)]:
        here = items.where(F.size("words") >= size if size == WINDOW else F.size("words") == size)
        wanted = keep(_located(here, "item", F.col("words"), size, None, "item_id"))
        found = (_located(docs, "doc", words_of(F.col("text")), size, rough_map(wanted), "doc_id", "text_hash")
                 .join(broadcast_if_small(wanted, WANTED), "hash")
                 .select("doc_id", "text_hash", "item_id", F.explode(_windows(F.col("doc"), F.col("item"), size))
                         .alias("start"), F.lit(size).alias("size")))
        hits = found if hits is None else hits.unionByName(found)

    found = hits.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).agg(
        F.array_sort(F.collect_set("item_id")).alias("items"),
        F.collect_set(F.struct("start", "size")).alias("windows"))
    places = F.array_sort(F.array_distinct(F.flatten(F.transform(
        "windows", lambda w: F.sequence(w["start"], w["start"] + w["size"] - 1)))))
    return docs.select("doc_id", "text_hash", F.size(words_of(F.col("text"), lower=False)).cast("bigint").alias("n_words")).join(
        found.select("hit_id", "hit_hash", "items", places.alias("covered")),
        F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left").select(
        "doc_id", "n_words", F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("covered", F.array().cast("array<int>")).alias("covered"))


def _windows(doc: Column, item: Column, size: int) -> Column:
    """Where in the document the windows around a common fingerprint start that agree word by word."""
    def part(side: Column, back: Column) -> Column:
        return F.slice(side["around"], side["before"] - back + 1, size)
    same = F.filter(F.sequence(F.lit(0), F.least(doc["before"], item["before"])), lambda back: (
        F.size(part(doc, back)) == size) & (part(doc, back) == part(item, back)))
    return F.transform(same, lambda back: doc["at"] - back)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no window of any benchmark item."""
    found = find_benchmark_passages(row_keys(docs), benchmark)
    return split_off(docs, found.where(F.size("covered") > 0))[0]


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in all documents: how many words they cover and which items they are from."""
    found = find_benchmark_passages(read_table(spark, sf_dir, "documents"),
                                    read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("covered").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("covered") > 0).alias("contaminated"))
