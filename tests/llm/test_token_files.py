from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from mastwatch import InputError
from mastwatch.llm import stream_vbyte
from mastwatch.llm.token_files import read_token_files, write_token_files
from mastwatch.llm.tokenizing import Vocabulary, get_vocabulary_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, get_vocabulary_path("word_bpe_49k.json"), end_id=1)


@settings(deadline=None)
@given(st.lists(st.one_of(*(st.integers(0, 256**size - 1) for size in (1, 2, 3, 4)))))
def test_stream_vbyte_round_trips(numbers):
    control, data = stream_vbyte.encode(np.array(numbers, np.uint32))
    assert stream_vbyte.decode(control, data, len(numbers)).tolist() == numbers


def test_stream_vbyte_separates_control_and_data_bytes():
    control, data = stream_vbyte.encode(np.array([255, 256, 65536, 1 << 24]))
    assert control.tolist() == [0b11_10_01_00]
    assert data.tolist() == [255, 0, 1, 0, 0, 1, 0, 0, 0, 1]


def test_token_files_round_trip_in_doc_id_order(spark, vocabulary, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (n * 37 % 200, random_text(n, n)) for n in range(200)
    ] + make_edge_case_rows()
    output_dir = tmp_path / "token files"
    write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        vocabulary,
        str(output_dir),
        3000,
    )
    stored = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    expected = Counter(
        (doc_id, (*tokenizer.encode(text or "").ids, 1)) for doc_id, text, *_ in rows
    )
    assert (
        Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4"))) for r in stored)
        == expected
    )
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == sorted(doc_ids[:-2]) + [None, None]
    assert [row.start for row in stored] == [
        0,
        *accumulate(r.n_tokens for r in stored[:-1]),
    ]
    assert len(list(output_dir.glob("*.tokens"))) > 1


def test_frequent_tokens_use_one_byte_and_corruption_is_detected(
    spark, vocabulary, tmp_path
):
    write_token_files(
        documents(spark, [(1, "zebra giraffe " * 2000)]), vocabulary, str(tmp_path)
    )
    (file,) = tmp_path.glob("*.tokens")
    assert file.stat().st_size < 4000 * 1.25 + 100
    # Deliberately corrupt the last byte.
    file.write_bytes(file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_table_round_trips_and_non_empty_directory_is_rejected(
    spark, vocabulary, tmp_path
):
    write_token_files(documents(spark, []), vocabulary, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(InputError, match="not empty"):
        write_token_files(documents(spark, []), vocabulary, str(tmp_path))
