"""Routing, validation and normalisation of landed documents.

Each landed file is routed to its feed's document shape through the registry,
parsed once into a VARIANT and checked against the shape with expressions
generated from it (``weatherlake.functions.docspec``).  A rejected file gets a
reason and never stops the others.  Accepted documents are rewritten in the
stored (raw) spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlake.feeds import registry_lookup
from weatherlake.functions.docspec import conforms, is_object, project, to_json_text
from weatherlake.functions.json_values import whole_json
from weatherlake.shapes import SHAPES


def route_feed(scan: DataFrame, registry: DataFrame) -> DataFrame:
    """Schema and data type per landed file; only feeds with a data type are supported."""
    reg = registry_lookup(registry).select("parameter", "schema_name", "data_type")
    return (scan.select("path", "parameter").join(reg, "parameter", "left")
            .select("path", "parameter", "schema_name", "data_type",
                    (F.col("schema_name").isNotNull() & F.col("data_type").isNotNull())
                    .alias("supported")))


def _by_shape(schema_name: Column, build) -> Column:
    out = None
    for name, shape in SHAPES.items():
        value = build(shape)
        out = F.when(schema_name == name, value) if out is None else out.when(schema_name == name, value)
    return out


def parse_document(content: Column, is_text: bool = False) -> Column:
    """UTF-8 bytes (or text) -> VARIANT, NULL when not valid UTF-8 JSON."""
    if is_text:
        return whole_json(content)
    return F.when(F.is_valid_utf8(content), whole_json(F.decode(content, "UTF-8")))


def spread(files: DataFrame) -> DataFrame:
    """Spread whole documents over all cores before CPU-heavy parsing.

    Checking a document costs far more than reading its bytes, and a listing
    of a few large files can arrive in very few partitions.  Hashing on the
    path spreads them over the cluster's parallelism deterministically (task
    retries see the same rows) without sorting the file bytes first.
    """
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism, "path")


def check_documents(files: DataFrame, content: str = "content",
                    schema_name: str = "schema_name", naming: str = "raw",
                    is_text: bool = False) -> DataFrame:
    """Check each row's document against its shape.

    Returns the input columns except ``content`` plus ``accepted``, ``reason``
    (NULL exactly when accepted) and ``validated_data`` (the accepted document
    restricted to its shape, in ``naming`` spelling).

    Each document is parsed once.  The verdict and the normalised text are
    computed in stacked projections over the parsed value, and the rows then
    pass through a one-element generator: a later filter on ``accepted`` can
    then not be pushed below it, which would copy the parse into every
    reference of the predicate.
    """
    doc = F.col("_doc")
    text = F.col(content).cast("string") if is_text else F.col(content)
    fits = _by_shape(F.col(schema_name), lambda shape: conforms(shape, doc))
    empty = F.coalesce(F.length(content), F.lit(0)) == 0
    reason = F.when(empty, "empty file")
    if not is_text:
        reason = reason.when(~F.is_valid_utf8(content), "not UTF-8 text")
    reason = (reason.when(doc.isNull(), "not valid JSON")
              .when(~is_object(doc), "not a JSON object")
              .when(~F.coalesce(fits, F.lit(False)),
                    F.concat(F.lit("does not fit the "), F.col(schema_name), F.lit(" schema"))))
    keep = [c for c in files.columns if c != content]
    parsed = files.withColumn("_doc", parse_document(text, is_text))
    verdicts = parsed.select(*keep, "_doc", reason.alias("reason"))
    normalized = verdicts.select(
        *keep, "reason",
        F.when(F.col("reason").isNull(), normalized_text(doc, F.col(schema_name), naming))
        .alias("validated_data"))
    fields = [*keep, "reason", "validated_data"]
    fenced = normalized.select(F.inline(F.array(F.struct(*fields))))
    return fenced.withColumn("accepted", F.col("reason").isNull())


def routed_files(scan: DataFrame, registry: DataFrame) -> DataFrame:
    """Landed files of supported feeds with their schema name.

    The registry is broadcast and joined on the feed name, so file bytes never
    move through a shuffle to be routed.
    """
    reg = registry_lookup(registry).select("parameter", "schema_name", "data_type")
    return spread(scan.select("path", "parameter", "content").join(reg, "parameter")
                  .where(F.col("data_type").isNotNull()))


def validate_documents(scan: DataFrame, registry: DataFrame) -> DataFrame:
    """(path, parameter, accepted, reason) for each supported landed file."""
    return check_documents(routed_files(scan, registry)).select("path", "parameter", "accepted", "reason")


def normalized_text(doc: Column, schema_name: Column, naming: str = "raw") -> Column:
    """JSON text of a document restricted to its shape, in raw or wire spelling."""
    return _by_shape(schema_name, lambda shape: to_json_text(project(shape, doc, naming)))


def normalize_documents(scan: DataFrame, registry: DataFrame) -> DataFrame:
    """(path, parameter, validated_data) for each accepted file, in the stored spelling."""
    checked = check_documents(routed_files(scan, registry)).where("accepted")
    return checked.select("path", "parameter", "validated_data")
