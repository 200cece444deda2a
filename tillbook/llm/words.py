"""Compute 64-bit hashes of words and word n-grams, vectorised over the UTF-8 bytes of a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import HASH_MULTIPLIER, mix64, concat_ranges

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_WORD_BYTE_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_NON_WHITESPACE_BYTE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

# The first two UTF-8 bytes of the Unicode blocks General Punctuation and CJK Symbols and Punctuation.
_UNICODE_PUNCTUATION_PREFIXES = (0xE280, 0xE281, 0xE380)


class TokenHashes(NamedTuple):
    """Token hashes for a batch of texts. The tokens of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def get_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans of any length, eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & _LOW_BYTE_MASKS.take(bytes_left, mode="clip"))
            + bytes_left.view(np.uint64) * HASH_MULTIPLIER
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        span_ids,
        hash_chunks(
            starts[span_ids] + chunk_offsets, lengths[span_ids] - chunk_offsets
        ),
    )
    return hashes


def _get_space_delimited_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`get_utf8_buffer`, but append a space to each text so that tokens never cross text boundaries."""
    return get_utf8_buffer(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )


def _tokenize_bytes(
    data: np.ndarray, text_offsets: np.ndarray, token_mask: np.ndarray
) -> TokenHashes:
    boundaries = np.flatnonzero(np.diff(token_mask, prepend=False))
    starts = boundaries[::2].copy()
    return TokenHashes(
        _hash_spans(data, starts, boundaries[1::2] - starts),
        np.searchsorted(starts, text_offsets),
    )


def tokenize_on_whitespace(texts: pa.Array) -> TokenHashes:
    """Split texts on ASCII whitespace and hash the tokens unchanged."""
    data, offsets = _get_space_delimited_buffer(texts)
    return _tokenize_bytes(
        data,
        offsets,
        np.frombuffer(data.tobytes().translate(_NON_WHITESPACE_BYTE_TABLE), bool),
    )


def tokenize_normalized(texts: pa.Array) -> TokenHashes:
    """Lower-case texts, split them on whitespace and punctuation, and hash the tokens."""
    data, offsets = _get_space_delimited_buffer(pc.utf8_lower(texts))
    token_mask = np.frombuffer(bytearray(data).translate(_WORD_BYTE_TABLE), bool)
    lead_offsets = np.flatnonzero((data == 0xC2) | (data >> 1 == 0xE2 >> 1))
    latin1_symbols = lead_offsets[data[lead_offsets] == 0xC2]
    unicode_punctuation = lead_offsets[
        np.isin(
            data[lead_offsets].astype(np.int32) << 8 | data[lead_offsets + 1],
            _UNICODE_PUNCTUATION_PREFIXES,
        )
    ]
    token_mask[latin1_symbols[:, None] + np.arange(2)] = False
    token_mask[unicode_punctuation[:, None] + np.arange(3)] = False
    return _tokenize_bytes(data, offsets, token_mask)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the ``n`` tokens starting at each position. The caller must skip n-grams that cross a text boundary."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, n):
        combined *= HASH_MULTIPLIER
        combined += hashes[shift : shift + count]
    return mix64(combined)
