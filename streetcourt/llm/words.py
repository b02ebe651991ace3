"""Splitting many texts into words at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, the place of every word among them, and how many words there are up to each text's end.

    Words stand between ASCII white space; a null text has none.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    found = split.flatten().dictionary_encode()
    words, which = found.dictionary, found.indices.to_numpy()
    ends = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
    nothing = words.index("").as_py()  # left where a text begins or ends with white space
    if nothing >= 0:
        real = which != nothing
        ends = np.concatenate([[0], np.cumsum(real)])[ends]
        which = which[real]
        which = which - (which > nothing)
        words = pa.concat_arrays([words[:nothing], words[nothing + 1 :]])
    return words, which, ends
