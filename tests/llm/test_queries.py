"""Tests for the built-in queries: schemas, query plans, and SQL definitions where available."""

import re

import duckdb
import pytest

from mastwatch.llm import queries
from mastwatch.sql_definitions import sql_definition
from tests.llm.corpus import collect_multiset

EXPECTED_SCHEMAS = {
    queries.source_mixture: "doc_id:bigint,size:bigint,source_size:bigint,target:double,"
    "taken:bigint",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.deduplicated_lines: "doc_id:bigint,text:string,n_lines:int",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,"
    "n_known:bigint,train_tokens:bigint,base_score:double,score:double",
    queries.near_duplicate_classes: "doc_id:bigint,class_id:bigint,n_links:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.stored_token_ids: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_query_returns_one_row_per_document_and_preserves_spark_conf(
    spark, data_root, query
):
    data_dir = str(data_root / "sf0.001")
    original_conf = spark.conf.getAll
    result = query(spark, data_dir)
    assert result.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
    assert collect_multiset(result, "doc_id") == collect_multiset(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("query", [queries.nearest_vectors, queries.quality_verdicts])
def test_query_matches_sql_definition(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(sql_definition(query)).to_arrow_table()
    result = query(spark, sample_dir).toArrow()
    assert [(f.name, f.type) for f in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    sort_keys = [(name, "ascending") for name in result.column_names]
    assert (
        result.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )


def test_quality_rules_use_single_scan_without_python_udf_or_shuffle(
    spark, sample_dir, capsys
):
    queries.quality_verdicts(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and not re.search(
        "Exchange|Python|Arrow|Pandas", plan
    )
