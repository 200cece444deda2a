"""Batch tokenization and sentence boundary detection, using a byte-level BPE file from the tokenizers library."""

import json
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tillbook.llm.words import get_utf8_buffer

# The pattern a byte-level pre-tokenizer uses to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer file maps these bytes to the same code point, and all other bytes to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_SENTENCE_END_PATTERN = re.compile(rb"""[.!?]["')\]]*\Z""")
_SENTENCE_TERMINATORS = tuple(terminator.encode() for terminator in "\n。！？")

# Delimits words encoded in one call. It has a space after a visible character, so it cannot occur inside a word.
_SEPARATOR = "<| |>"
_WORD_BATCH_SIZE = 1 << 15


class Vocabulary(NamedTuple):
    """Maps token bytes to ids, which double as BPE merge ranks, and added tokens to their ids."""

    ids: dict[bytes, int]
    added: dict[str, int]

    @property
    def size(self) -> int:
        return max([*self.ids.values(), *self.added.values()]) + 1

    @property
    def id_type(self) -> np.dtype:
        """The token id dtype: uint16 if every id fits, otherwise uint32."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file, raising ``ValueError`` if its vocabulary alone does not determine the token ids."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model.get("merges", [])
    ]
    if not (
        model["type"] == "BPE"
        and merged_ids == sorted(set(merged_ids))
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    byte_decoder = {code: code for code in _PRINTABLE_BYTES} | dict(
        enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 256)
    )
    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token: rank for token, rank in model["vocab"].items() if token not in added
    }
    return Vocabulary(
        {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in ranks.items()
        },
        added,
    )


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts wherever a space follows a visible ASCII character.

    Return the dictionary-encoded words and each text's offsets into them.
    """
    data, text_offsets = get_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data - 0x21 < 0x7F - 0x21
    is_boundary[:-1] &= data == 0x20
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(
        word_offsets, text_offsets.astype(np.int32)
    )


class Encoder:
    """Produces the same ids as the tokenizers library with ``add_special_tokens=False``, at a fraction of the cost.

    No token spans a visible character and a following space. Texts are therefore split at those boundaries, each
    distinct word is encoded once, and the words' token ids are concatenated.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._id_type = vocabulary.id_type
        self._separator_id = vocabulary.size
        special_tokens = {**vocabulary.added, _SEPARATOR: self._separator_id}
        self._bpe = tiktoken.Encoding(
            "",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=vocabulary.ids,
            special_tokens=special_tokens,
        )

        self._full_stop, self._hard_stop, self._spaced = np.zeros(
            (3, vocabulary.size), bool
        )
        for token, token_id in vocabulary.ids.items():
            self._full_stop[token_id] = _SENTENCE_END_PATTERN.search(token) is not None
            self._hard_stop[token_id] = token.endswith(_SENTENCE_TERMINATORS)
            self._spaced[token_id] = token[:1].isspace()

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return the token ids of each word."""
        chunks = [np.array([self._separator_id], np.uint32)]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            joined = get_utf8_buffer(
                pc.binary_join_element_wise(
                    words.slice(start, _WORD_BATCH_SIZE), "", _SEPARATOR
                )
            )[0]
            chunks.append(
                self._bpe.encode_to_numpy(
                    joined.tobytes().decode(), allowed_special="all"
                )
            )
        ids = np.concatenate(chunks)
        separator_indices = np.flatnonzero(ids == self._separator_id)
        offsets = separator_indices - np.arange(len(separator_indices))
        return pa.ListArray.from_arrays(
            offsets, np.delete(ids, separator_indices).astype(self._id_type)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Texts must be non-null."""
        words, text_offsets = _words(texts)
        ids = self._merge(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )

    def ends_sentence(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of tokens that end a line or sentence. ASCII punctuation counts only before whitespace."""
        is_sentence_end = self._hard_stop[ids]
        candidates = np.flatnonzero(self._full_stop[ids[:-1]])
        is_sentence_end[candidates[self._spaced[ids[candidates + 1]]]] = True
        return is_sentence_end
