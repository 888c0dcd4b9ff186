"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table
directory. Its output is written to Parquet and read back as the next stage's ``docs``. All stages
but the last preserve their input columns, including extra ones. Empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wattmix.llm import exact_dedup, mixing, near_dedup, packing, quality, tokens
from wattmix.llm.corpus import read_documents
from wattmix.llm.queries import (
    SEQUENCE_LENGTH,
    fit_default_quality_model,
    default_mix_config,
)
from wattmix.session import build_session
from wattmix.sources.scratch import ScratchWorkspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects or that contain no words.

    Duplicate rows are kept or dropped together. Without labels, every document with words is kept.
    """
    return quality.drop_low_quality(docs, fit_default_quality_model(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null and empty texts are treated as equal."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Rows with no words or a null id are kept."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights, treating null as its own source.

    A document appears once for each time it is sampled, from zero to three times.
    Documents with no words are never sampled.
    """
    return mixing.resample(docs, default_mix_config())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and sequence position. Duplicate rows are packed separately."""
    return packing.pack_documents(docs, tokens.get_tokenizer_path(), SEQUENCE_LENGTH)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    *filter_stages, (_, pack_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with ScratchWorkspace(spark, "pipeline") as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        # Packing materializes its own output, so the intermediate tables can be deleted on exit.
        return pack_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder to write the sequences to")
    args = parser.parse_args()
    chunks_df = run(build_session(), args.data_dir)
    packing.assemble_sequences(chunks_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
