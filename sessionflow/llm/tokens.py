"""Fast exact encoding with vocabulary files of the ``tokenizers`` library.

Both supported kinds of file cut text at single spaces before they merge characters, so a text's
ids are the ids of its space-separated chunks in a row. Remembering chunks already encoded makes
ordinary text several times faster than encoding it whole. Texts with runs of white space, where
the cut depends on the neighbours, are encoded whole.
"""

from __future__ import annotations

import json
import os

import numpy as np
from tokenizers import Tokenizer

_REMEMBERED = 1_000_000
_MARKS = ".,;:!?"


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    ``_REMEMBERED`` bounds the memory used for remembered chunks, not the text that is encoded.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        with open(path, encoding="utf-8") as file:
            self.spaces_matter = json.load(file)["pre_tokenizer"]["type"] == "ByteLevel"
        self.inner: dict[str, bytes | None] = {}  # chunks after a space
        self.outer: dict[str, bytes | None] = {}  # chunks that start a line
        self.newline = self._encode(["\n"])[0]
        self.marks: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, known: dict, chunks: set[str], prefix: str) -> None:
        new = [c for c in chunks if c not in known]
        if len(known) + len(new) > _REMEMBERED:
            known.clear()
            new = list(chunks)
        # White space inside a chunk leaves it without ids of its own where spaces matter.
        known.update((c, None) for c in new if self.spaces_matter)
        usable = [c for c in new if not self.spaces_matter or c.split() == [c]]
        # Marks after a letter are cut off before characters merge, so "word" also serves "word." and "word,".
        stems = [(c, s if s and s[-1].isalpha() else c) for c in usable for s in (c.rstrip(_MARKS),)]
        fresh = list({s for _, s in stems if known.get(s) is None})
        known.update(zip(fresh, self._encode([prefix + s for s in fresh])))
        for c, s in stems:
            if c is not s:
                end = c[len(s):]
                if end not in self.marks:
                    if len(self.marks) > 10_000:
                        self.marks.clear()
                    self.marks[end] = self._encode([end])[0]
                known[c] = known[s] + self.marks[end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as bytes."""
        if not self.spaces_matter:
            split = [t.replace("\n", " ").split(" ") for t in texts]
            self._learn(self.inner, {c for s in split for c in s}, "")
            return [b"".join(map(self.inner.__getitem__, s)) for s in split]
        lines = [[line.split(" ") for line in t.split("\n")] for t in texts]
        self._learn(self.outer, {line[0] for t in lines for line in t}, "")
        self._learn(self.inner, {c for t in lines for line in t for c in line[1:]}, " ")
        out: list[bytes | None] = []
        for text in lines:
            try:
                out.append(self.newline.join([b"".join([self.outer[line[0]], *map(self.inner.__getitem__, line[1:])])
                                              for line in text]))
            except TypeError:  # a chunk without ids of its own
                out.append(None)
        whole = [i for i, x in enumerate(out) if x is None]
        for i, ids in zip(whole, self._encode([texts[i] for i in whole])):
            out[i] = ids
        return out
