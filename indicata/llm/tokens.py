"""Byte-level BPE token ids of many texts at a time."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: The public split pattern of the byte-level vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 50256
#: Tokens that the default vocabulary has besides its ranks.
ADDED_TOKENS = {"<|endoftext|>": END_OF_TEXT}

#: A space before other white space or the end: there a token may span two spaces.
_LOOSE_SPACE = re.compile(r" (?:\s|$)")


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file of the default vocabulary; ``folder`` defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class BatchEncoder:
    """Token ids of a batch of texts, encoding each different word once.

    A token never runs across a space that is followed by a character other than white
    space, so a text is cut there, the different words of the batch are encoded together
    and their ids are gathered back.  Texts with other runs of spaces are encoded whole.
    Names of added tokens are ordinary characters in a text, except in ``encode_with``.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                      special_tokens={})
        self._opens_word = np.zeros(max(ranks.values()) + 1, bool)
        self._opens_word[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """One array of unsigned 32-bit ids per text."""
        whole = [text == "" or _LOOSE_SPACE.search(text) is not None for text in texts]
        ids = [self._plain(text) if alone else None for text, alone in zip(texts, whole)]
        rest = [i for i, alone in enumerate(whole) if not alone]
        if rest:
            for i, found in zip(rest, self._by_word([texts[i] for i in rest])):
                ids[i] = found
        return ids

    def encode_with(self, added: dict[str, int], texts: list[str]) -> list[np.ndarray]:
        """Like ``encode``, but each name in ``added`` becomes its single id."""
        if not added:
            return self.encode(texts)
        cut = re.compile("(" + "|".join(map(re.escape, added)) + ")").split
        parts = [cut(text) for text in texts]  # every other part is a name
        plain = iter(self.encode([part for own in parts for part in own[::2]]))
        return [np.concatenate([np.array([added[part]], np.uint32) if i % 2 else next(plain) for i, part in enumerate(own)])
                for own in parts]

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self._bpe.encode_ordinary(text), np.uint32)

    def _by_word(self, texts: list[str]) -> list[np.ndarray]:
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        offsets = words.offsets.to_numpy()
        coded = words.values.dictionary_encode()
        listed = pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary)
        joined = pc.binary_join(listed, pa.scalar(" ", pa.large_string()))[0].as_py()
        distinct = self._plain(" " + joined)
        starts = np.flatnonzero(self._opens_word[distinct])
        sizes = np.diff(starts, append=len(distinct))
        code = coded.indices.to_numpy()
        size = sizes[code].astype(np.int64)
        size[offsets[:-1]] = 0  # a text's first word has no space before it
        ends = np.cumsum(size)
        source = np.repeat(starts[code] - (ends - size), size)
        source += np.arange(len(source))
        flat = distinct[source]
        bounds = np.concatenate(([0], ends))[offsets]
        return [np.concatenate((self._plain(text.partition(" ")[0]), flat[a:b]))
                for text, a, b in zip(texts, bounds[:-1], bounds[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> BatchEncoder:
    """The encoder of a rank file, loaded once per Python worker."""
    return BatchEncoder(path)
