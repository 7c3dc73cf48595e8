"""Queries that run each corpus operator over the full tables in a data directory.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Queries
that train a model exclude a deterministic holdout set from training and flag it as ``held_out``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, lit, transform, when

from mastwatch.functions.compose import any_of, holds
from mastwatch.llm import mixing, quality
from mastwatch.llm.inner_product_search import top_inner_products
from mastwatch.llm.jaccard_join import find_similarity_classes
from mastwatch.llm.language_id import identify_languages, train_language_filters
from mastwatch.llm.language_model import score_documents, train_language_model
from mastwatch.llm.line_dedup import dedup_lines
from mastwatch.llm.packing import pack_documents
from mastwatch.llm.token_files import read_token_files, write_token_files
from mastwatch.llm.tokenizing import Vocabulary, get_vocabulary_path
from mastwatch.llm.toxicity import score_toxicity, train_toxicity
from mastwatch.workspace import new_shared_path

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3


def _read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the given fold. Documents with null ids are in no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return holds(checksum % num_folds == fold).alias("held_out")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 5, 2, 1."""
    docs = _read_table(spark, data_dir)
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.count_sampled_words(mixing.plan_mixture(docs, weights))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    docs = _read_table(spark, data_dir)
    held_out = _is_held_out(4, 2)
    model = train_toxicity(
        docs, _read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", predicted, "passages"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines that differ from an earlier line by at most one word."""
    return dedup_lines(_read_table(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each ``vec_id`` divisible by 50.

    Components are first quantized to units of 1/256.
    """

    def quantize(component: Column) -> Column:
        return when(
            F.abs(component) < float("inf"), floor(256 * component.cast("double"))
        )

    embeddings = _read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a trigram model of the corpus."""
    docs = _read_table(spark, data_dir)
    held_out = _is_held_out(5, 1)
    model = train_language_model(
        docs.filter(~held_out), new_shared_path(spark, "language-model")
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return find_similarity_classes(_read_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    docs = _read_table(spark, data_dir)
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    metrics = {name: col(name) for name in metric_names}
    base_failed = any_of(rule.rejects(metrics) for rule in quality.BASE_RULES)
    evaluated = quality.evaluate_quality(
        docs, quality.plan_cascade(docs), report=metric_names
    )
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, with a confidence score."""
    docs = _read_table(spark, data_dir)
    held_out = _is_held_out(3, 1)
    filters = train_language_filters(docs.filter(~held_out))
    return identify_languages(docs, filters).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = new_shared_path(spark, "token-files")
    vocabulary = Vocabulary.load(
        spark, get_vocabulary_path("word_bpe_49k.json"), end_id=1
    )
    write_token_files(_read_table(spark, data_dir), vocabulary, output_dir)
    stored = read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return the position of each document piece."""
    vocabulary = Vocabulary.load(
        spark, get_vocabulary_path("byte_bpe_50k.json"), end_id=0
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(_read_table(spark, data_dir), vocabulary).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )
