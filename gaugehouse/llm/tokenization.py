"""Tokenizes batches of texts without truncation, using a vocabulary file from the `tokenizers` library."""

import codecs
import json
import os
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from gaugehouse.llm.batches import sizes_to_offsets, text_slices

DEFAULT_FILE = "word_bpe_49k.json"
END_ID = 1
_BATCH_BYTES = 8 << 20
_WORD_CACHE_BYTES = 16 << 20
_TOKENIZER_CALL_BYTES = 16 << 10

# The config of a tokenizer that lower-cases, drops whitespace and never merges letters with punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_END = "</w>"
# With that config, these letters followed by this punctuation form exactly two pre-tokens, the first lower-cased.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_MARKS = '!"#$%&()*,.:;?'

Encode = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition broadcast to the executors, and its end-of-document id."""

    shared: Broadcast
    size: int
    end_id: int
    is_wordwise: bool

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ) -> Self:
        """Load a local tokenizer file, by default `word_bpe_49k.json` in the `TOKENIZER_DIR` directory."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text(encoding="utf-8")
        size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        broadcast = spark.sparkContext.broadcast({"definition": definition})
        return cls(broadcast, size, end_id, _is_wordwise(json.loads(definition)))

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch], run_bytes: int = _BATCH_BYTES
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """Tokenize a task's `doc_id` and `text` rows into chunks of document ids and token ids, end id included.

        A chunk has at most `run_bytes` of text, or a single longer text, and uses about ten times that in memory.
        """
        # Workers reuse broadcast values across tasks, so the encoder can be cached in this one.
        if "encode" not in (worker_cache := self.shared.value):
            worker_cache["encode"] = self._encoder(worker_cache["definition"])
        for batch in batches:
            for chunk in text_slices(batch["text"], run_bytes):
                yield batch["doc_id"][chunk], self._ended(
                    worker_cache["encode"](batch["text"][chunk])
                )

    def _encoder(self, definition: str) -> Encode:
        # Spark already gives each core its own task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        id_type = pa.from_numpy_dtype(np.min_scalar_type(self.size - 1))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return (
            _WordwiseEncoder(tokenizer, id_type)
            if self.is_wordwise
            else partial(_encode_each, tokenizer, id_type)
        )

    def _ended(self, ids: pa.ListArray) -> pa.ListArray:
        offsets = ids.offsets.to_numpy()
        return _to_list_array(
            offsets + np.arange(len(offsets)),
            np.insert(ids.values.to_numpy(), offsets[1:], self.end_id),
        )


def as_binary(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
    """Serialise each slice of `ids` between consecutive `offsets` as little-endian unsigned 32-bit integers."""
    data = ids[offsets[0] : offsets[-1]].astype("<u4", copy=False)
    byte_offsets = ((offsets - offsets[0]) * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def _is_wordwise(definition: dict[str, Any]) -> bool:
    model = definition["model"]
    return (
        definition["normalizer"]
        == {"type": "Sequence", "normalizers": _WORDWISE_NORMALIZERS}
        and definition["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORDWISE_PRE_TOKENIZERS}
        and model.get("end_of_word_suffix") == _WORD_END
        and not model.get("dropout")
        and all(
            byte + _WORD_END in model["vocab"]
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in definition["added_tokens"]
        )
    )


class _WordwiseEncoder:
    """Produces the same ids as a tokenizer several times faster by encoding each distinct word only once."""

    def __init__(self, tokenizer: Tokenizer, id_type: pa.DataType) -> None:
        bpe_tokenizer = Tokenizer(tokenizer.model)
        bpe_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._tokenize, self._merge = (
            partial(_encode_each, backend, id_type)
            for backend in (tokenizer, bpe_tokenizer)
        )
        self._last_ids = np.array(
            [
                token_id
                for token, token_id in bpe_tokenizer.get_vocab().items()
                if token.endswith(_WORD_END)
            ]
        )
        ((byte_level_letters, _),) = tokenizer.pre_tokenizer.pre_tokenize_str(
            _PLAIN_LETTERS
        )
        self._byte_symbols = "".join(map(chr, range(256))).translate(
            dict(zip(_PLAIN_LETTERS.encode(), byte_level_letters))
        )
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(id_type))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return _encode_by_distinct_words(self._of_words, texts)

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        suffixes = pc.utf8_ltrim(words, _PLAIN_LETTERS)
        is_plain = (
            pc.binary_length(pc.ascii_ltrim(suffixes, _PLAIN_MARKS)).to_numpy() == 0
        )
        letters = pc.utf8_lower(pc.ascii_rtrim(words.filter(is_plain), _PLAIN_MARKS))
        plain_ids = _encode_by_distinct_words(
            self._of_pieces,
            pc.binary_join_element_wise(letters, suffixes.filter(is_plain), " "),
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [plain_ids, self._tokenize(words.filter(~is_plain))]
        ).take(indices)

    def _of_pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        cache_hits = pc.index_in(self._known, pre_tokens)
        indices = np.full(len(pre_tokens), -1)
        indices[cache_hits.drop_null()] = pc.indices_nonzero(cache_hits.is_valid())
        uncached = pre_tokens.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(uncached))
        ids = pa.concat_arrays([self._known_ids, self._of_new_pieces(uncached)])
        if self._known.nbytes + uncached.nbytes <= _WORD_CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                ids,
            )
        return ids.take(indices)

    def _of_new_pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply the BPE merges directly to batches of plain pre-tokens, then split the output at end-of-word ids."""
        chunks = pc.binary_join(
            pa.ListArray.from_arrays(
                [*range(0, len(pre_tokens), 64), len(pre_tokens)], pre_tokens
            ),
            " ",
        )
        symbols = [
            codecs.charmap_decode(chunk.as_buffer(), "strict", self._byte_symbols)[0]
            for chunk in chunks
        ]
        ids = self._merge(pa.array(symbols, pa.string())).values.to_numpy()
        word_offsets = np.r_[0, np.flatnonzero(np.isin(ids, self._last_ids)) + 1]
        return _to_list_array(
            word_offsets[sizes_to_offsets(pc.binary_length(pre_tokens).to_numpy() > 0)],
            ids,
        )


def _encode_by_distinct_words(encode_words: Encode, texts: pa.Array) -> pa.ListArray:
    words = pc.ascii_split_whitespace(texts.cast(pa.string()))
    text_offsets = words.offsets
    words = words.values.dictionary_encode()
    ids = encode_words(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)


def _encode_each(
    tokenizer: Tokenizer, id_type: pa.DataType, texts: pa.Array
) -> pa.ListArray:
    encoded_chunks = [pa.array([], pa.list_(id_type))]
    for chunk in text_slices(texts, _TOKENIZER_CALL_BYTES):
        encodings = tokenizer.encode_batch_fast(
            texts[chunk].to_pylist(), add_special_tokens=False
        )
        encoded_chunks.append(
            pa.array([encoding.ids for encoding in encodings], pa.list_(id_type))
        )
    return pa.concat_arrays(encoded_chunks)


def _to_list_array(offsets: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
