"""Five-stage pipeline that converts raw documents into packed training tokens.

Each stage is a function of ``(spark, docs, sf_dir)``. Its result is materialized as Parquet in the
shared folder and read back as the next stage's ``docs``, so losing an executor recomputes at most
part of one stage. All stages except the last preserve their input columns, including extra ones.
Texts are never truncated, and an empty input produces an empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.filesystem import require_path_absent
from martwright.llm.jaccard_join import drop_near_duplicates
from martwright.llm.mixing import apply_mix
from martwright.llm.packing import build_sequences, chunk_documents, pack_chunks
from martwright.llm.repetition import drop_repetitive
from martwright.llm.reports import CHUNK_COLUMNS, read_corpus, standard_mix
from martwright.llm.secret_scan import redact_secrets
from martwright.scratch import materialize_result
from martwright.session import start_session
from martwright.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including null and empty texts."""
    return drop_repetitive(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster, and one copy of each text with a null id."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. Null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target share.

    A row is sampled at most twice, and copies keep the original id.
    """
    return apply_mix(docs, standard_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the chunks into 1024-token sequences.

    Duplicates and null texts are included. Each chunk has its token ``ids``, which
    ``packing.build_sequences`` concatenates into padded rows.
    """
    packed_df = pack_chunks(chunk_documents(docs))
    return packed_df.withColumn("ids_crc32", F.crc32("ids")).select(
        *CHUNK_COLUMNS, "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a warehouse folder and return the packed chunks.

    Each stage's output is deleted once the next one is written, so only the final table remains.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_corpus(spark, sf_dir)
        _, stage = STAGES[n_stages - 1]
        return materialize_result(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a warehouse's documents into padded training sequences, as Parquet in a new folder."""
    parser = argparse.ArgumentParser(prog="corpus_pipeline", description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    args = parser.parse_args(argv)
    spark = start_session("martwright corpus pipeline")
    require_path_absent(spark, args.output)
    write_table(build_sequences(run(spark, args.input)), args.output)


if __name__ == "__main__":
    main()
