"""Ids of byte-level vocabularies, given by the ``tokenizers`` library.

These vocabularies never join a space to what precedes it, so texts are cut
there and every distinct string is encoded once per task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import BPE

#: Strings that a task remembers, of at most ``LONG`` characters each: some 30 MB.
REMEMBERED, LONG = 150_000, 64
#: White space before a space: such texts aren't cut at spaces.
_UNEVEN = tuple(c + " " for c in map(chr, range(0x3001)) if c.isspace())


class Remembered(dict):
    """Ids by string, for the strings that a task has met lately. It goes with the task."""

    def __init__(self, encode: Callable[[list], list[bytes]], limit: int = REMEMBERED):
        self.encode, self.limit = encode, limit

    def look_up(self, split: list[list]) -> list[bytes]:
        """The joined ids of every list of strings."""
        met = set().union(*split)
        new = list(met.difference(self))
        if len(self) + len(new) > self.limit:  # what occurs again now is likely to do so later
            again = {string: self[string] for string in met.intersection(self)}
            self.clear()
            self.update(again)
        self.update(zip(new, self.encode(new)))
        coded = [b"".join(map(self.__getitem__, strings)) for strings in split]
        for string in new:
            if len(string) > LONG:
                del self[string]
        return coded


@lru_cache(maxsize=1)
def library(spec: str, special: bool) -> Tokenizer:
    """The encoder of a vocabulary file's text. Special tokens' strings are ordinary text unless ``special`` is set."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    made, model = Tokenizer.from_str(spec), json.loads(spec)["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    made.model = BPE(model["vocab"], merges, cache_capacity=0)  # strings are remembered here already
    made.encode_special_tokens = not special
    made.no_padding()
    made.no_truncation()
    return made


def token_bytes(spec: str) -> list[bytes]:
    """The bytes that each id of a vocabulary file's text stands for; none for special tokens."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}  # other bytes are shown by the characters from 256 on
    others = iter(range(256, 512))
    byte_of = {chr(b if b in printable else next(others)): b for b in range(256)}
    parsed = json.loads(spec)
    special, vocabulary = {t["content"] for t in parsed["added_tokens"]}, parsed["model"]["vocab"]
    tokens = [b""] * (1 + max([*vocabulary.values(), *(t["id"] for t in parsed["added_tokens"])], default=-1))
    for token, i in vocabulary.items():
        if token not in special:
            tokens[i] = bytes(map(byte_of.__getitem__, token))
    return tokens


class TextEncoder:
    """Ids of whole texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, spec: str, special: bool = True):
        self.library = library(spec, special)
        self.known = Remembered(self._strings)

    def _strings(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def texts(self, texts: list[str]) -> list[bytes]:
        split = []
        for text in texts:
            first, *rest = [text] if any(c in text for c in _UNEVEN) else text.split(" ")
            split.append([first, *[" " + piece for piece in rest]])
        return self.known.look_up(split)
