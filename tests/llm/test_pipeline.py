from collections import Counter

import corpus_pipeline
from mastwatch.workspace import materialize
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    words,
)

FOOTER = "all rights are reserved by the authors"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = random_text("original", 200)
    rows = [
        (1, f"{original}\n{FOOTER}"),
        (2, f"{random_text(2, 50)}\n{FOOTER} 2024"),
        (3, f"two more {original} words"),
        (4, "junk " * 100),
        (5, original),
        *make_edge_case_rows(long_words=3000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, (results or [docs])[-1], str(tmp_path)), name)
        )
    filtered_df, line_deduped_df, near_deduped_df, mixed_df, packed_df = results
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    def count_doc_ids(df):
        return Counter(row.doc_id for row in df.collect())

    edge_case_ids = [None, -5, 906, 906, 907]
    assert count_doc_ids(filtered_df) == Counter([1, 2, 3, 5, 907, *edge_case_ids])
    assert count_doc_ids(line_deduped_df) == Counter([1, 2, 3, 907, *edge_case_ids])
    assert line_deduped_df.filter("doc_id = 2").first().text == random_text(2, 50)
    assert count_doc_ids(near_deduped_df) == Counter([1, 2, *edge_case_ids])

    def count_words(df):
        return sum(len(words(row.text)) for row in df.collect())

    assert (
        count_words(mixed_df) == count_words(near_deduped_df)
        and count_doc_ids(mixed_df)[1] == count_doc_ids(mixed_df)[None] == 3
    )
    assert collect_multiset(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_multiset(mixed_df, "doc_id")


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
