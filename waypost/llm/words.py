"""Tokenize batches of text into dictionary-encoded words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from waypost.llm.arrays import lengths_to_offsets, pack_column, unpack_column

ASCII_SPACES = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedBatch(NamedTuple):
    """All tokens in a batch, in input order. `starts` and `stops` are byte offsets from the start of the batch."""

    numbers: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    stops: np.ndarray
    text_bounds: np.ndarray


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes) -> TokenizedBatch:
    """Split texts on the ASCII `separators`, lowercase ASCII letters, and dictionary-encode the words."""
    data, offsets = unpack_column(texts)
    raw_bytes = data.tobytes()
    word_mask = np.frombuffer(
        raw_bytes.translate(bytes(code not in separators for code in range(256))), bool
    )
    prev_in_word = np.insert(word_mask, 0, False)
    curr_in_word = np.append(word_mask, False)
    is_start = curr_in_word & ~prev_in_word
    is_stop = prev_in_word & ~curr_in_word
    is_start[offsets], is_stop[offsets] = curr_in_word[offsets], prev_in_word[offsets]
    starts = np.flatnonzero(is_start)
    stops = np.flatnonzero(is_stop)
    word_bytes = np.frombuffer(
        raw_bytes.translate(bytes(range(256)).lower(), separators), np.uint8
    )
    encoded = pack_column(
        word_bytes, lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    return TokenizedBatch(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        starts,
        stops,
        np.searchsorted(starts, offsets),
    )
