"""Tokenization of Arrow batches for the language models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is lowercased, so uppercase start and end markers cannot collide with real tokens.
START, END = "S", "E"

# Texts are processed in chunks of roughly this size, regardless of the batch size.
PIECE_BYTES = 2 << 20


def token_lists(texts: pa.Array) -> Iterator[pa.ListArray]:
    """Yield each text's ASCII-lowercased words plus ``END``, in chunks of a few megabytes."""
    texts = texts.cast(pa.string()).fill_null("")
    chunk_ids = pc.binary_length(texts).to_numpy().cumsum() // PIECE_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts[start:stop]), END, " "
        )
        yield pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
