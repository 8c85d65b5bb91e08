"""Fill-in-the-middle training texts.

A text is cut at two places between its units, words with the white space before
them, and its parts are put in an order that asks a model for the middle after
it has seen both sides.  One match of a repeated group covers the whole text and
keeps the end of every repetition: their number is the number of units, and the
two cuts are looked up in them.

Draws depend on the seed and the document's id alone, so every run, retry and
order of the rows gives the same training texts.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.tables import read_table

UNITS = regex.compile(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)*")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"


def _cut(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    """Number of units of each text and, in code points, where its two drawn cuts are."""
    found = []
    for text, a, b in zip(texts, one.to_pylist(), two.to_pylist()):
        ends = UNITS.fullmatch(text.as_py()).ends(1)
        first, second = sorted((a % (len(ends) + 1), b % (len(ends) + 1)))
        found.append((len(ends), ends[first - 1] if first else 0, ends[second - 1] if second else 0))
    return pa.StructArray.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(3)],
                                      names=["n", "first", "second"])


def _draw(doc_id: Column, seed: int, place: int) -> Column:
    """A number below 2**32 from the digest of seed and id; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``doc_id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of each document.

    About ``percent`` of the texts are rearranged, ``suffix_first`` percent of
    these to suffix, prefix, middle (``spm``), the others to prefix, suffix,
    middle (``psm``).  The rest, empty texts and texts that hold one of the marks
    stay ``plain``, without part lengths.  A null text counts as empty, repeated
    rows get the same result, and other columns are ignored.
    """
    cut = F.arrow_udf(_cut, "n bigint, first bigint, second bigint")
    draws = [_draw(F.col("doc_id"), seed, k) for k in range(4)]
    plain = (F.col("text") == "") | F.col("text").rlike(MARKS) | (draws[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    parts = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .select("doc_id", "text", form.alias("form"), cut("text", draws[0], draws[1]).alias("cut"))
             .select("doc_id", "text", "form", "cut.*"))
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), F.col("first")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", F.col("first") + 1, F.col("second") - F.col("first")))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", F.col("second") + 1, F.length("text")))
    moved = F.col("form") != "plain"
    return parts.select(
        "doc_id", "n", "form", F.when(moved, F.col("first")).alias("prefix_chars"),
        F.when(moved, F.col("second") - F.col("first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"))


def original_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    part = F.split(output, MARKS)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as fill-in-the-middle texts, by digests of the result and of the text restored from it."""
    texts = fill_in_middle(read_table(spark, sf_dir, "documents"))
    return texts.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
