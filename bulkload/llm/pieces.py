"""Encode texts with a tokenizer that sees each distinct piece of text once.

Corpora repeat their words, and a tokenizer never merges across certain spaces. Texts
are therefore cut there, and a worker remembers the ids of the first pieces it meets, up
to a fixed number, from task to task. The ids are those of encoding the whole text at once.
"""

from __future__ import annotations

import re
import sys
import types
from collections.abc import Callable, Iterator
from itertools import filterfalse

import numpy as np
from tokenizers import Tokenizer

#: Pieces that a worker remembers, about 200 bytes each, and the longest of them in characters.
REMEMBERED, LONGEST = 900_000, 80
#: Texts whose unknown pieces are encoded in one call.
TOGETHER = 200


def kept(name: str, build: Callable):
    """What ``build`` made when this Python process first asked for ``name``.

    Spark reuses worker processes, so later tasks find it ready.
    """
    store = vars(sys.modules.setdefault("kept_by_worker", types.ModuleType("kept_by_worker")))
    if name not in store:
        store[name] = build()
    return store[name]


class Pieces:
    """Encodes texts by their pieces; ids come as little-endian unsigned 32-bit integers.

    ``cut`` splits a text into its first piece and the others, each of which ``lead``
    precedes in the text; it returns None for a text that must stay whole. ``between``
    may stand between pieces without merging with them and encodes to one id; its
    characters other than white space must not be in a piece that is joined by it.
    """

    def __init__(self, tokenizer: Tokenizer, cut: Callable, lead: str, between: str):
        self.tokenizer, self.cut, self.lead, self.between = tokenizer, cut, lead, between
        (self.border,) = self._ids([between])[0]
        self.plain = re.compile(rf"[^\s{re.escape(between.strip())}]{{1,{LONGEST}}}").fullmatch
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _bytes(self, texts: list[str]) -> list[bytes]:
        return [np.array(x, "<u4").tobytes() for x in self._ids(texts)]

    def _joined(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of plain pieces, encoded as one text."""
        text = self.between.join(["", *(self.lead + p for p in pieces)])
        ids = np.array(self._ids([text])[0], "<u4")
        ends = np.append(np.flatnonzero(ids == self.border), len(ids)).tolist()
        data = ids.tobytes()
        return {p: data[4 * a + 4 : 4 * b] for p, a, b in zip(pieces, ends[:-1], ends[1:], strict=True)}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for i in range(0, len(texts), TOGETHER):
            group = texts[i : i + TOGETHER]
            cuts = [self.cut(x) or (x, []) for x in group]
            new = set()
            for _, others in cuts:
                new.update(filterfalse(self.known.__contains__, others))
            plain = [p for p in new if self.plain(p)]
            found = self._joined(plain) if plain else {}
            odd = [p for p in new if p not in found]
            passing = dict(zip(odd, self._bytes([self.lead + p for p in odd]), strict=True))
            if len(self.known) >= REMEMBERED:
                passing |= found
            self.known |= found | passing
            for first, (_, others) in zip(self._bytes([x for x, _ in cuts]), cuts, strict=True):
                yield first + b"".join(map(self.known.__getitem__, others))
            for p in passing:
                del self.known[p]
