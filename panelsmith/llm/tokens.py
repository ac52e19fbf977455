"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import sys
from itertools import chain, compress, repeat
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Both the byte-level and the word-end vocabularies start a new piece at a space
# between two other characters, and at a full stop or comma after a letter. Texts
# split there encode to the same ids, and frequent pieces are encoded only once.
_SPACE = re.compile(r"(?<=\S)(?= \S)|(?<=[^\W\d_])(?=[.,])")
_STOP = r"(\p{L})([.,])"
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
# Texts in which not every space starts a piece, or that hold the mark put there.
_UNEVEN = rf"{_WHITE}{_WHITE}|^{_WHITE}|\x00"
_MOST_PIECES = 500_000
_TEXTS = 1000
# New pieces are encoded many to a text, between marks that become one id each.
_MARK, _JOINED = " |", 50


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places start to start + size, one span after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class TextEncoder:
    """Encodes batches of texts as the tokenizer does by itself, also around names
    of special tokens; remembers the ids of some hundred thousand pieces."""

    def __init__(self, content: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(content)
        self._mark = self._tokenizer.encode(_MARK, add_special_tokens=False).ids
        self._known: dict[str, int] = {}
        self._ids, self._sizes = np.empty(0, np.uint32), np.empty(0, np.int64)

    def encode(self, texts: pa.Array | list[str | None]) -> list[np.ndarray]:
        """Ids of each text as uint32; none for a missing or empty text."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        return [ids for start in range(0, len(texts), _TEXTS) for ids in self._encode(texts.slice(start, _TEXTS))]

    def _encode(self, texts: pa.Array) -> list[np.ndarray]:
        uneven = pc.match_substring_regex(texts, _UNEVEN)
        stops = pc.replace_substring_regex(texts.filter(pc.invert(uneven)), _STOP, "\\1\x00\\2")
        even = pc.split_pattern(pc.replace_substring(stops, " ", "\x00 "), "\x00")
        others = pa.array([_SPACE.split(text) for text in texts.filter(uneven).to_pylist()], even.type)
        pieces = pa.concat_arrays([even, others])
        coded = pieces.flatten().dictionary_encode()
        used = self._places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        known = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(self._sizes)), pa.array(self._ids))
        taken = known.take(pa.array(used))
        found, cuts = taken.values.to_numpy(), taken.offsets.to_numpy()[np.append(0, np.cumsum(pc.list_value_length(pieces).to_numpy()))]
        order = np.argsort(np.argsort(uneven.to_numpy(zero_copy_only=False), kind="stable"))
        return [found[cuts[i] : cuts[i + 1]] for i in order.tolist()]

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where the ids of each of these different pieces are kept."""
        places = np.fromiter(map(self._known.get, pieces, repeat(-1)), np.int64, len(pieces))
        if len(self._known) > _MOST_PIECES:  # only pieces in use stay
            old = np.flatnonzero(places >= 0)
            kept = places[old]
            self._ids = self._ids[_spans((np.cumsum(self._sizes) - self._sizes)[kept], self._sizes[kept])]
            self._sizes, places[old] = self._sizes[kept], np.arange(len(old))
            self._known = {pieces[i]: place for place, i in enumerate(old.tolist())}
        new = np.flatnonzero(places < 0)
        if len(new):
            some = [pieces[i] for i in new.tolist()]
            # A mark needs a space and another character on both of its sides.
            alone = [piece[:1] != " " or piece[-1:].isspace() or "|" in piece for piece in some]
            some = [*compress(some, alone), *(piece for piece, single in zip(some, alone, strict=True) if not single)]
            new, count = new[np.argsort(~np.array(alone), kind="stable")], sum(alone)
            parts = [self._each(some[:count]), *(self._joined(some[i : i + 200 * _JOINED]) for i in range(count, len(some), 200 * _JOINED))]
            places[new] = np.arange(len(new)) + len(self._sizes)
            self._known.update(zip(some, places[new].tolist(), strict=True))
            self._ids, self._sizes = (np.concatenate([old, *more]) for old, more in zip((self._ids, self._sizes), zip(*parts, strict=True), strict=True))
        return places

    def _each(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that are encoded by themselves, and how many each has."""
        coded = [part.ids for part in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(coded), np.uint32), np.array([len(ids) for ids in coded], np.int64)

    def _joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that marks can part."""
        texts = [_MARK.join([*pieces[i : i + _JOINED], ""]) for i in range(0, len(pieces), _JOINED)]
        ids, _ = self._each(texts)
        marks = np.flatnonzero(ids == self._mark[0])
        if len(self._mark) != 1 or len(marks) != len(pieces):
            return self._each(pieces)
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1


def worker_encoder(content: str) -> TextEncoder:
    """The Python worker's encoder for a tokenizer file's content. Workers
    outlive tasks, so later tasks find the pieces that earlier ones encoded."""
    kept = sys.modules.setdefault("_text_encoders", ModuleType("_text_encoders")).__dict__
    name = f"encoder_{hash(content)}"
    if name not in kept:
        kept[name] = TextEncoder(content)
    return kept[name]


def tokenizer_content(folder: str | None, name: str) -> str:
    """Content of a tokenizer file, read where the job is submitted and shipped
    with it; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
