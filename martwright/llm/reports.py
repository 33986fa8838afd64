"""Reports that run each operator with standard settings on a warehouse's ``documents`` table.

Each report has one row per document or chunk, with hashes in place of text and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.filesystem import PathLike, escape_glob
from martwright.llm.jaccard_join import jaccard_components
from martwright.llm.language_id import identify_languages, learn_languages
from martwright.llm.license_templates import CORE_PHRASES
from martwright.llm.licenses import scan_licenses
from martwright.llm.mixing import cyclic_weights, plan_mix
from martwright.llm.packing import chunk_documents, pack_chunks
from martwright.llm.repetition import measure_repetition
from martwright.llm.secret_scan import find_secrets
from martwright.llm.sharding import assign_shards
from martwright.sources.tables import repartition_small_scan, table_path

CHUNK_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def read_corpus(
    spark: SparkSession, warehouse_dir: PathLike, table: str = "documents"
) -> DataFrame:
    """Read all columns of a warehouse table, repartitioning small tables to use all cores."""
    return repartition_small_scan(
        spark.read.parquet(escape_glob(table_path(warehouse_dir, table)))
    )


def secret_report(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Count each document's secrets by kind, and list them as ``kind:start:end``.

    ``base_sha256`` is the hash of the pattern-matched spans only, excluding ``random`` spans.
    """

    def count_secrets(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != "random")
    return find_secrets(read_corpus(spark, warehouse_dir)).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def packing_report(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Pack documents into 1024-token sequences and return one row per chunk, with its checksum."""
    chunks = chunk_documents(read_corpus(spark, warehouse_dir))
    return pack_chunks(chunks, summaries={"ids_crc32": F.crc32("ids")}).select(
        *CHUNK_COLUMNS
    )


def shard_report(
    spark: SparkSession, warehouse_dir: PathLike, *, n_shards: int = 8
) -> DataFrame:
    """Assign documents to shards balanced by byte size. ``law`` names the sharding strategy.

    ``grown_shard`` is null because this strategy does not guarantee a document's assignment when
    a shard is added.
    """
    return assign_shards(read_corpus(spark, warehouse_dir), n_shards).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_report(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Label each document with its licenses. ``score`` is the highest coverage, or 0 if none match.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover core phrase matches only.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    core_matches = F.filter(
        "licenses", lambda match: match["template"] < len(CORE_PHRASES)
    )
    return scan_licenses(read_corpus(spark, warehouse_dir)).select(
        "doc_id",
        "n_words",
        F.size(core_matches).cast("long").alias("n_base"),
        F.array_min(core_matches["start"]).alias("first_word"),
        F.array_max(core_matches["start"]).alias("last_word"),
        format_labels(core_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.coverage"), F.lit(0.0)).alias("score"),
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with a 150% word budget, cyclic source weights 3, 1, 2 and at most two epochs."""
    return plan_mix(docs, cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2)


def mix_report(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Report how many words the standard mix takes from each document."""
    return standard_mix(read_corpus(spark, warehouse_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_report(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Train on the documents that are not ``held_out``, then predict every document's language."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_corpus(spark, warehouse_dir)
    model = learn_languages(docs.filter(~held_out))
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_report(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_components(read_corpus(spark, warehouse_dir))


def repetition_report(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the filter."""
    return measure_repetition(
        read_corpus(spark, warehouse_dir).select("doc_id", "text")
    ).drop("text")
