"""Pipeline that converts raw documents into training token shards.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is checkpointed to
Parquet, so recomputation after an executor failure is limited to part of a single stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthlog.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    token_shards,
)
from hearthlog.llm.jobs import read_table
from hearthlog.llm.language_model import TrigramModel
from hearthlog.session import get_spark, apply_session_defaults
from hearthlog.sources import scratch
from hearthlog.sources.files import escape_glob, write_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus's labelled languages."""
    apply_session_defaults(spark)
    return language.filter_by_language(docs, TrigramModel.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    apply_session_defaults(spark)
    return near_duplicates.deduplicate_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count."""
    apply_session_defaults(spark)
    return mixing.resample(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token ids to shards and return each document's position, length and checksum."""
    return token_shards.write_shards(
        docs, folder or scratch.new_scratch_path(spark)
    ).checksums()


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Writes one table per stage and a `shards` directory to `out_dir`, which defaults to a scratch path.
    """
    out_dir = out_dir or scratch.new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_fn = (
            partial(stage, folder=f"{out_dir}/shards")
            if stage is write_tokens
            else stage
        )
        with scratch.temporary(spark):
            write_parquet(stage_fn(spark, docs, sf_dir), f"{out_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{out_dir}/{name}"))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out_dir", help="a new folder for the stages' tables and the token shards"
    )
    args = parser.parse_args()
    run(get_spark(), args.data_dir, args.out_dir)


if __name__ == "__main__":
    main()
