import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mastwatch.llm.bin_search import best_fit_decreasing, improve_packing
from mastwatch.llm.packing import assemble_sequences, pack_documents
from mastwatch.llm.queries import packed_pieces
from mastwatch.llm.tokenizing import Vocabulary, get_vocabulary_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, get_vocabulary_path("byte_bpe_50k.json"), end_id=0)


def test_local_search_uses_fewer_bins_than_best_fit():
    bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert (
        len(bins) == 3
        and sorted(map(sorted, improve_packing(bins, 10))) == [[3, 3, 4]] * 2
    )
    rng = random.Random(1)
    bins = best_fit_decreasing([rng.randint(400, 900) for _ in range(3000)], 2048)
    assert len(improve_packing(bins, 2048)) < 0.97 * len(bins)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(12, 70), max_size=24))
def test_local_search_preserves_items_and_reaches_local_optimum(sizes):
    bins = improve_packing([[size] for size in sizes], 100)
    assert Counter(size for items in bins for size in items) == Counter(sizes)
    assert all(0 < sum(items) <= 100 for items in bins)
    if len(bins) > -(-sum(sizes) // 100):
        for target_bin, source_bin in permutations(bins, 2):
            for n_removed, n_added in ((0, 1), (1, 1), (1, 2), (2, 1)):
                for removed in combinations(target_bin, n_removed):
                    for added in combinations(source_bin, n_added):
                        new_load = sum(target_bin) - sum(removed) + sum(added)
                        assert (
                            not max(sum(target_bin), sum(source_bin)) < new_load <= 100
                        )


def test_pieces_reconstruct_documents_and_are_packed_contiguously(spark, vocabulary):
    boundary_rows = [(300 + n, " a" * n) for n in (63, 64, 127, 128)]
    rows = (
        [(n, random_text(n, n % 40)) for n in range(300)]
        + boundary_rows
        + make_edge_case_rows(long_words=3000)
    )
    docs = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(
        docs, vocabulary, capacity=64, pool_sequences=64, docs_per_task=120
    )
    pieces = packed_df.collect()

    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "").ids, 0]
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            start = max(end - 64, 0)
            token_bytes = np.array(ids[start:end], "<u4").tobytes()
            expected[doc_id, piece, start, end - start, token_bytes] += 1
    assert Counter(tuple(piece)[:5] for piece in pieces) == expected

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for parts in sequences.values():
        *offsets, total = 0, *accumulate(part.length for part in parts)
        assert [part.offset for part in parts] == offsets and total <= 64
    assert len(sequences) <= 1.03 * sum(piece.length for piece in pieces) / 64
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        n: b"".join(part.ids for part in parts) for n, parts in sequences.items()
    }


def test_sample_corpus_packs_into_minimum_number_of_sequences(spark, sample_dir):
    packed_df = packed_pieces(spark, sample_dir)
    n_sequences, n_tokens = packed_df.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length)"
    ).first()
    assert n_sequences == -(-n_tokens // 2048)


def test_empty_table(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).collect() == []
