"""Token ids of whole texts, each distinct word encoded once.

The tokenizers used here never build a token across a space that a visible
character follows: the space belongs to what comes after it.  Texts are
therefore cut there, the distinct parts of a batch are encoded by the
tokenizer, and the ids are put together again.  Nor do they build one from
letters and the punctuation marks next to them, so such parts take the ids of
their words and marks.  The result equals encoding each text in one piece.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CUT = re.compile(r" (?=\S)")
#: A space before white space or at the end, where the plain split at spaces would cut wrongly.
_LOOSE_SPACE = r" (?:[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]|$)"
#: Parts that are cut further, between letters and the marks, digits or line end next to them.  No
#: apostrophes, which belong to what follows them, and no brackets, which names of added tokens have.
_OTHER = r"""(?:[!"#$%&()*+,\-./0-9:;=?@^_`~]+\n?|\n)"""
_CUTTABLE = re.compile(rf" ?[A-Za-z]*(?:{_OTHER}[A-Za-z]+)*{_OTHER}?")
_PIECES = re.compile(rf" ?(?:[A-Za-z]+|{_OTHER})")
#: Words given to the tokenizer as one text, which costs it far less than as many texts.
_JOINED_WORDS = 32
#: Parts that the cache holds before it starts anew, parts given to the tokenizer at once,
#: and the bytes of text encoded at a time.
_CACHED_PARTS, _ENCODED_PARTS, _SLICE_BYTES = 800_000, 20_000, 4 << 20


def slices_by_size(texts: pa.Array, most: int = _SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``most`` bytes of text each, one row at least."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // most
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]
    return ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


class _Cache:
    """Parts and their ids: part ``code`` has ``ids[starts[code]:starts[code + 1]]``."""

    def __init__(self):
        self.codes: dict[str, int] = {}
        self.ids, self.starts = np.empty(1 << 16, np.uint32), np.zeros(1 << 14, np.int64)

    def add(self, parts: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        n, end = len(self.codes), int(self.starts[len(self.codes)])
        self.codes.update(zip(parts, range(n, n + len(parts))))
        if n + len(parts) >= len(self.starts):
            self.starts = np.resize(self.starts, 2 * (n + len(parts)) + 1)
        if end + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * (end + len(ids)))
        self.starts[n + 1:n + len(parts) + 1] = end + np.cumsum(lengths)
        self.ids[end:end + len(ids)] = ids


def _strings(texts: pa.Array) -> list[str]:
    """Like ``to_pylist`` for texts without NULL, several times as fast."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def _joined(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` at ``starts``, one after another."""
    after = np.cumsum(lengths)
    return ids[np.repeat(starts - (after - lengths), lengths) + np.arange(after[-1] if len(after) else 0)]


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path``; each text ends with ``end_id``."""

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._end = end_id
        # A word's last token has this suffix; without one, its first token has the space before it.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._at_edge = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self._at_edge[[i for token, i in vocabulary.items() if (
            token.endswith(self._suffix) if self._suffix else token.startswith("\u0120"))]] = True
        self._new_cache()

    def _new_cache(self) -> None:
        self._cache = _Cache()
        self._cache.add([""], np.array([self._end], np.uint32), np.array([1]))  # code 0 ends a text

    def _renew_cache(self, parts: list[str]) -> None:
        """Forget all parts but those of ``parts``, most of which are common ones."""
        old = self._cache
        self._new_cache()
        kept = [p for p in dict.fromkeys(parts) if p and p in old.codes]
        codes = np.fromiter(map(old.codes.__getitem__, kept), np.int64, len(kept))
        lengths = old.starts[codes + 1] - old.starts[codes]
        self._cache.add(kept, _joined(old.ids, old.starts[codes], lengths), lengths)

    def _codes_of(self, parts: list[str]) -> np.ndarray:
        """The cache's code of each part; parts it lacks are encoded first."""
        if len(self._cache.codes) > _CACHED_PARTS:
            self._renew_cache(parts)
        known = self._cache.codes
        codes = np.fromiter(map(known.get, parts, repeat(-1)), np.int64, len(parts))
        lacking = np.flatnonzero(codes < 0)
        if len(lacking):
            new = [parts[i] for i in lacking.tolist()]
            self._learn(list(dict.fromkeys(new)))
            codes[lacking] = np.fromiter(map(known.__getitem__, new), np.int64, len(new))
        return codes

    def _learn(self, new: list[str]) -> None:
        """Add distinct parts that the cache lacks."""
        known = self._cache.codes
        words, others, cut = [], [], {}
        for part in new:
            if self._may_join(part):
                words.append(part)
            elif _CUTTABLE.fullmatch(part) and len(pieces := _PIECES.findall(part)) > 1:
                cut[part] = pieces
            else:
                others.append(part)
        flat = list(chain.from_iterable(cut.values()))
        lacking = set(flat).difference(known, new)
        words += [p for p in lacking if self._may_join(p)]
        others += [p for p in lacking if not self._may_join(p)]
        for parts, tokens_of in ((words, self._tokens_of_words), (others, self._tokens_of)):
            for a in range(0, len(parts), _ENCODED_PARTS):
                some = parts[a:a + _ENCODED_PARTS]
                self._cache.add(some, *tokens_of(some))
        if cut:
            codes = np.fromiter(map(known.__getitem__, flat), np.int64, len(flat))
            starts = self._cache.starts[codes]
            lengths = self._cache.starts[codes + 1] - starts
            firsts = np.cumsum([0, *map(len, cut.values())])[:-1]
            self._cache.add(list(cut), _joined(self._cache.ids, starts, lengths), np.add.reduceat(lengths, firsts))

    def _may_join(self, part: str) -> bool:
        """Whether exactly one token of ``part`` is at an edge."""
        return part[0] == " " and part[1:].isalpha() if self._suffix else part.rfind(" ") == 0

    def _tokens_of(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``parts``, one after another, and how many each has."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _tokens_of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters with a space before them."""
        ids, _ = self._tokens_of(["".join(words[a:a + _JOINED_WORDS]) for a in range(0, len(words), _JOINED_WORDS)])
        edges = np.flatnonzero(self._at_edge[ids])
        if len(edges) != len(words):  # the tokenizer cuts some of these words itself
            return self._tokens_of(words)
        return ids, np.diff(edges, prepend=-1) if self._suffix else np.diff(edges, append=len(ids))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = pc.split_pattern(texts, " ")
        loose = pc.match_substring_regex(texts, _LOOSE_SPACE)
        if pc.any(loose).as_py():
            pieces = pa.array([_CUT.split(t) if bad else p for t, p, bad in zip(
                texts.to_pylist(), pieces.to_pylist(), loose.to_pylist())], pieces.type)
        ends = pieces.offsets.to_numpy().astype(np.int64)
        ends -= ends[0]
        flat = pieces.flatten()
        words = flat.dictionary_encode()
        distinct = _strings(pc.binary_replace_slice(words.dictionary, 0, 0, " "))
        # A text's first part has no space before it; an empty one has no ids.
        firsts = _strings(flat.take(pa.array(ends[:-1])))
        found = self._codes_of(distinct + [f for f in firsts if f])
        codes = found[:len(distinct)][words.indices.to_numpy()]
        starts, lengths = self._cache.starts[codes], np.diff(self._cache.starts)[codes]
        filled = np.array([f != "" for f in firsts], dtype=bool)
        own = found[len(distinct):]
        lengths[ends[:-1]] = 0
        at = ends[:-1][filled]
        starts[at], lengths[at] = self._cache.starts[own], np.diff(self._cache.starts)[own]
        starts, lengths = np.insert(starts, ends[1:], 0), np.insert(lengths, ends[1:], 1)
        return (_joined(self._cache.ids, starts, lengths),
                np.cumsum(lengths)[ends[1:] + np.arange(len(firsts))])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Bounded slices of ``texts`` (NULL: empty) as (first row, ids, end of each text in ids)."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        for a, b in slices_by_size(texts):
            yield (a, *self._encode(texts[a:b]))


@lru_cache(maxsize=1)
def shared_encoder(path: str, end_id: int) -> TextEncoder:
    """The encoder of this Python worker, whose cache serves all of its tasks.

    It keeps to one thread, as other tasks use the other cores.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path, end_id)


def vocabulary_size(path: str) -> int:
    """How many ids the tokenizer file at ``path`` knows; its largest id is one less."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size()
