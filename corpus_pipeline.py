"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the previous stage's output, and the input data directory.
All stages except the last preserve the input schema, including any extra columns.
Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from mastwatch.llm.jaccard_join import drop_near_duplicates
from mastwatch.llm.line_dedup import drop_repeated_lines
from mastwatch.llm.mixing import (
    assign_cyclic_weights,
    build_mixed_documents,
    plan_mixture,
)
from mastwatch.llm.packing import pack_documents
from mastwatch.llm.quality import drop_low_quality
from mastwatch.llm.queries import SOURCE_WEIGHTS
from mastwatch.llm.runtime import keep
from mastwatch.llm.tokenizing import Vocabulary, get_vocabulary_path
from mastwatch.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within one word of an earlier line, and drop documents left with no words."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the document with the smallest id per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target weight.

    A document appears up to three times with the same id, each time with its sampled passages.
    """
    return build_mixed_documents(
        docs, plan_mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into 2048-token sequences."""
    vocabulary = Vocabulary.load(
        spark, get_vocabulary_path("byte_bpe_50k.json"), end_id=0
    )
    return pack_documents(docs, vocabulary).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
