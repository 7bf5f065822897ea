"""Encoders whose vocabulary Spark sends to the tasks that use them.

Both take any text as ordinary text: the strings of special tokens inside it
have no special meaning.
"""

from __future__ import annotations

import base64
import re
from functools import cached_property

import numpy as np
import pyarrow.compute as pc

#: Characters of text encoded at a time; a longer text is taken alone.
CHARACTERS = 1_000_000
#: How byte-pair rank files split text before merging.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space that PATTERN takes as one piece; the search for its end fails on runs of about a million signs.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` vocabulary: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def text_parts(batches):
    """Slices of the record batches with about ``CHARACTERS`` characters in their column ``text``."""
    for batch in batches:
        sizes = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // CHARACTERS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


class BytePairs:
    """Byte-pair encoding by ranks, which are the ids of the tokens.

    The single bytes are among the ranks, so that every text is given back byte by byte.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def _splitting_by(self, pattern: str):
        import tiktoken
        # The encoder needs some special token to look for; it is never allowed to take one.
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={"<|end|>": len(self.tokens)})

    @cached_property
    def _words(self):
        return self._splitting_by(PATTERN)

    @cached_property
    def _spaces(self):
        return self._splitting_by(r"\s+")

    @cached_property
    def tokens(self) -> list[bytes]:
        """The bytes of every id."""
        out = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            out[rank] = token
        return out

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as unsigned 32-bit numbers."""
        def ids(encoder, part):
            return encoder.encode_to_numpy(part, disallowed_special=())

        parts, done = [], 0
        for space in LONG_SPACE.finditer(text) if len(text) > 100_000 else ():
            # The last sign of a run belongs to the word after it, if there is one.
            end = space.end() - (space.end() < len(text))
            parts += ids(self._words, text[done:space.start()]), ids(self._spaces, text[space.start():end])
            done = end
        last = ids(self._words, text[done:])
        return np.concatenate([*parts, last]) if parts else last


class Pieces:
    """A sentence-piece model, given as the bytes of its file; it puts a space before every text."""

    def __init__(self, model: bytes):
        self.model = model

    @cached_property
    def _processor(self):
        import sentencepiece
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def tokens(self) -> list[bytes]:
        """The bytes of every id."""
        p = self._processor
        return [bytes([int(p.id_to_piece(i)[3:5], 16)]) if p.is_byte(i) else p.id_to_piece(i).replace("▁", " ").encode()
                for i in range(p.get_piece_size())]

    def encode(self, text: str) -> list[int]:
        return self._processor.encode(text, num_threads=1)
