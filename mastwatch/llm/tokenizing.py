"""Tokenize batches of texts using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus are repeats. Texts are therefore split into pieces at boundaries where the
tokenizer would split anyway, and only pieces missing from the worker's cache are tokenized.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from mastwatch.llm import arrays
from mastwatch.llm.texts import text_chunks

CHUNK_BYTES = 4_000_000
REMEMBERED_PIECES = 800_000

_PIECES_PER_CALL = 500
_WORDS_PER_TEXT = 100
_PRINTABLE, _LETTER, _VISIBLE_START = 1, 2, 4


def _byte_classes() -> np.ndarray:
    classes = np.zeros(256, np.uint8)
    classes[0x21:0x7F] = _PRINTABLE | _VISIBLE_START
    classes[[byte for byte in range(128) if chr(byte).isalpha()]] |= _LETTER
    # In UTF-8, non-ASCII whitespace has a lead byte of 0xC2 or 0xE1 to 0xE3.
    classes[0xC3:0xE1] = classes[0xE4:0xF5] = _VISIBLE_START
    return classes


_BYTE_CLASSES = _byte_classes()
_PROBE_TEXTS = [
    "".join(parts)
    for parts in product(["", "a", "É", "1", ".", "'s", " ", "\n"], repeat=4)
]


def get_vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    end_id: int
    size: int
    plain_specials: bool
    can_cut: bool

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, end_id: int, plain_specials: bool = False
    ) -> "Vocabulary":
        """Load and broadcast a tokenizer definition.

        With ``plain_specials``, special token strings in the input are encoded as ordinary text.
        Pre-splitting is disabled if it changes the token ids of the probe texts.
        """
        definition = Path(path).read_text(encoding="utf-8")
        encoder = _Encoder(definition, plain_specials)
        probes = pa.array(_PROBE_TEXTS)
        can_split = all(
            map(np.array_equal, encoder.in_pieces(probes), encoder.whole(probes))
        )
        size = max(end_id, *encoder.tokenizer.get_vocab().values()) + 1
        return cls(
            spark.sparkContext.broadcast(definition),
            end_id,
            size,
            plain_specials,
            can_split,
        )

    @property
    def dtype(self) -> str:
        """The narrowest dtype, uint16 or uint32, that fits every token id."""
        return "<u2" if self.size <= 1 << 16 else "<u4"

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``text``, appending ``end_id`` to each, and yield (chunk, ids, offsets)."""
        encoder = _get_worker_encoder(self.definition.value, self.plain_specials)
        for chunk in text_chunks(batches, CHUNK_BYTES):
            ids, offsets = (encoder.in_pieces if self.can_cut else encoder.whole)(
                chunk["text"]
            )
            terminated_ids = np.insert(ids.astype(self.dtype), offsets[1:], self.end_id)
            yield chunk, terminated_ids, offsets + np.arange(len(offsets))


class _Encoder:
    def __init__(self, definition: str, plain_specials: bool) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain_specials
        self._memory = (
            pa.array([], pa.binary()),
            np.zeros(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.uint32)], []
        for start in range(0, len(texts), _PIECES_PER_CALL):
            batch = texts[start : start + _PIECES_PER_CALL].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            counts += map(len, id_lists)
        return np.concatenate(ids), arrays.lengths_to_offsets(counts)

    def in_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cached, ids, id_offsets = self._memory
        data, text_offsets = arrays.from_binary_array(texts)
        splits = _safe_split_offsets(data, text_offsets)
        encoded = pa.concat_arrays(
            [cached, arrays.to_binary_array(data, splits)]
        ).dictionary_encode()
        new_ids, new_offsets = self._learn(
            encoded.dictionary[len(cached) :].cast(pa.string())
        )
        id_offsets = np.concatenate([id_offsets, new_offsets[1:] + len(ids)])
        ids = np.concatenate([ids, new_ids])

        # Frequent pieces tend to be cached first, so evict the newer half when the cache is full.
        size = len(encoded.dictionary)
        size = size if size <= REMEMBERED_PIECES else REMEMBERED_PIECES // 2
        size = min(size, int(np.searchsorted(id_offsets, 8 * REMEMBERED_PIECES)))
        self._memory = (
            encoded.dictionary[:size],
            ids[: id_offsets[size]],
            id_offsets[: size + 1],
        )

        piece_indices = encoded.indices.to_numpy()[len(cached) :]
        starts = id_offsets[piece_indices]
        counts = id_offsets[piece_indices + 1] - starts
        offsets = arrays.lengths_to_offsets(counts)[
            np.searchsorted(splits, text_offsets)
        ]
        return ids[arrays.ranges(starts, counts)], offsets

    def _learn(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize like :meth:`whole`, but concatenate plain words to halve the cost."""
        is_word = pc.match_substring_regex(pieces, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        words = pieces.filter(is_word)
        batch_starts = range(0, len(words), _WORDS_PER_TEXT)
        parts = [self.whole(pieces.filter(~is_word))]
        parts += [
            self._as_one_text(words[i : i + _WORDS_PER_TEXT]) for i in batch_starts
        ]
        ids = np.concatenate([ids for ids, _ in parts])
        counts = np.concatenate([np.diff(offsets) for _, offsets in parts])
        inverse_order = np.argsort(np.argsort(is_word, kind="stable"), kind="stable")
        starts = arrays.lengths_to_offsets(counts)[inverse_order]
        counts = counts[inverse_order]
        return ids[arrays.ranges(starts, counts)], arrays.lengths_to_offsets(counts)

    def _as_one_text(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoding = self.tokenizer.encode(
            "".join(words.to_pylist()), add_special_tokens=False
        )
        counts = np.bincount(np.array(encoding.word_ids, np.int64))
        if len(counts) != len(words):
            return self.whole(words)
        return np.array(encoding.ids, np.uint32), arrays.lengths_to_offsets(counts)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str, plain_specials: bool) -> _Encoder:
    """Return the worker's cached encoder, single-threaded by default as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition, plain_specials)


def _safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets that never fall inside a token of a word-splitting tokenizer.

    Texts are split at the space before a word, at a comma or period after a letter, and on both
    sides of a single line break.
    """
    classes = np.append(_BYTE_CLASSES[data], np.uint8(0))
    visible = (classes & _VISIBLE_START) > 0
    visible[text_offsets] = False
    previous = np.roll(classes, 1)[:-1]
    line_break = (data == ord("\n")) & ((previous & _PRINTABLE) > 0)
    punctuation = ((data == ord(",")) | (data == ord("."))) & ((previous & _LETTER) > 0)
    is_boundary = np.append(
        (data == ord(" ")) & visible[1:] | line_break | punctuation, True
    )
    is_boundary[1:] |= line_break & visible[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
