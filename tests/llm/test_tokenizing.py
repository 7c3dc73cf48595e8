import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from mastwatch.llm import tokenizing
from mastwatch.llm.tokenizing import Vocabulary, get_vocabulary_path

TEXT_FRAGMENTS = [
    *"aZ9.,'-é中Σİ😀 \n\t\r\x00\x1c\x85 ́ 　",
    *"  \n",
    "'s",
    "<|endoftext|>",
]


def make_edge_case_texts():
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(4000)
    ]


def encode(vocabulary, texts):
    batches = [
        pa.record_batch({"text": texts[n : n + 500]}) for n in range(0, len(texts), 500)
    ]
    chunks = vocabulary.encode(batches)
    return [
        part.tolist()
        for _, ids, offsets in chunks
        for part in np.split(ids, offsets[1:-1])
    ]


@pytest.mark.parametrize("plain_specials", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_splitting_and_caching_preserve_token_ids(
    spark, monkeypatch, name, plain_specials
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 2000)
    vocabulary = Vocabulary.load(spark, get_vocabulary_path(name), 7, plain_specials)
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    texts = make_edge_case_texts()
    tokenizer.encode_special_tokens = plain_specials
    assert vocabulary.can_cut
    assert encode(vocabulary, texts) == [
        tokenizer.encode(text).ids + [7] for text in texts
    ]


def test_falls_back_to_full_text_when_tokenizer_does_not_support_splitting(
    spark, tmp_path
):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    texts = make_edge_case_texts()
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    vocabulary = Vocabulary.load(spark, str(tmp_path / "prefixed.json"), end_id=70_000)
    assert not vocabulary.can_cut
    assert encode(vocabulary, texts) == [
        tokenizer.encode(text).ids + [70_000] for text in texts
    ]
