"""Byte-level BPE token ids of whole text columns.

A byte-level tokenizer first splits text into words and never merges across them. So each text is
cut where such a split is certain, and only pieces not seen before go through the tokenizer. Pieces
are told apart by a 64-bit hash.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np

from rentgauge.llm import spans

# Words seen since the last turnover; as many older ones are kept beside them.
MAX_KNOWN = 150_000


def _ascii(test) -> np.ndarray:
    return np.array([i < 128 and test(chr(i)) for i in range(256)])


_WORD = _ascii(str.isalnum)
_SOLID = _ascii(lambda c: True) & ~spans.WHITE
# An apostrophe may start a contraction, which is one token with its letters.
_MARK = _ascii(lambda c: c.isprintable() and not c.isalnum() and c not in "' ")


def certain_cuts(data: np.ndarray) -> np.ndarray:
    """Where a new word surely starts: white space after text, punctuation after a letter or digit.

    Letters beyond ASCII are recognised from U+00C0 to U+00FF; after others nothing is cut.
    """
    latin = np.zeros(len(data), dtype=bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cuts = np.zeros(len(data), dtype=bool)
    cuts[1:] = (spans.WHITE[data[1:]] & (_SOLID[data[:-1]] | latin[:-1])
                | _MARK[data[1:]] & (_WORD[data[:-1]] | latin[:-1]))
    return cuts


class WordIds:
    """Ids of whole texts from the ids of their words, each of which is looked up once.

    Words that stay out of use for a whole turnover of the cache are forgotten.
    """

    def __init__(self, cuts: Callable[[np.ndarray], np.ndarray],
                 ids_of: Callable[[list[bytes]], list[bytes]]):
        self.cuts, self.ids_of = cuts, ids_of
        self.known: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}

    def encode(self, block: spans.Block) -> list[bytes]:
        """The ids of each text of a block, as little-endian 32-bit numbers."""
        data = block.data
        starts, ends = block.runs(np.ones(len(data), dtype=bool), self.cuts(data))
        keys, first, which = np.unique(spans.byte_hashes(block, starts, ends),
                                       return_index=True, return_inverse=True)
        keys = keys.tolist()
        if len(self.known) > MAX_KNOWN:
            self.older, self.known = self.known, {}
        new = []
        for i, key in enumerate(keys):
            if key not in self.known:
                if (ids := self.older.get(key)) is None:
                    new.append(i)
                else:
                    self.known[key] = ids
        raw = data.tobytes()
        words = [raw[starts[first[i]]:ends[first[i]]] for i in new]
        self.known.update(zip((keys[i] for i in new), self.ids_of(words), strict=True))
        pieces = np.array([self.known[key] for key in keys] + [b""], dtype=object)[which]
        edges = np.searchsorted(starts, block.bounds).tolist()
        return [b"".join(pieces[a:b]) for a, b in zip(edges, edges[1:])]


class TokenIds:
    """Token ids by a ``tokenizers`` file, for one Python process."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = WordIds(certain_cuts, self._ids)

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def encode(self, block: spans.Block) -> list[bytes]:
        """The ids of each text of a block, as little-endian 32-bit numbers."""
        out = self.words.encode(block)
        raw = block.data.tobytes()
        for token in self.special:  # one token even inside a word
            if token in raw:
                for row in range(len(block)):
                    text = raw[block.bounds[row]:block.bounds[row + 1]]
                    if token in text:
                        out[row] = self._ids([text])[0]
        return out


_loaded: dict[str, TokenIds] = {}


def token_ids(path: str) -> TokenIds:
    """The tokenizer of a file, loaded once in each Python process."""
    if path not in _loaded:
        _loaded[path] = TokenIds(path)
    return _loaded[path]
