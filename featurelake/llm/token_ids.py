"""Token ids of whole blocks of texts through the ``tokenizers`` library.

Made for vocabularies that ignore case, split at white space and never join letters
with punctuation, such as ``word_bpe_49k.json``: the ids of a text are then those of
its parts in order, and only parts not seen before go through the tokenizer.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

from featurelake.llm.textbytes import Block, byte_hashes, lowered, word_spans

MARK = "␞"
LATIN = re.compile("[a-zà-öø-ÿ]+").fullmatch
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


def part_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words, with closing ASCII punctuation behind a plain letter or digit apart."""
    starts, ends = word_spans(data, offsets)
    if not len(starts):
        return starts, ends
    last = np.maximum.accumulate(np.where(_PUNCTUATION[data], -1, np.arange(len(data))))[ends - 1]
    byte, before = data[last], data[np.maximum(last, 1) - 1]
    letter = (byte < 128) | ((before == 0xC3) & (byte != 0x97) & (byte != 0xB7))
    cut = (last >= starts) & (last < ends - 1) & letter
    return np.sort(np.concatenate((starts, last[cut] + 1))), np.sort(np.concatenate((ends, last[cut] + 1)))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers from each start on, ``size`` of them, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class TokenIds:
    """Encodes blocks of texts and keeps the ids of their parts between tasks of a worker.

    Parts are told apart by a 64-bit hash of their bytes. Lower-case words of Latin
    letters need no normalising, so they skip that step of the tokenizer. All others
    take it, with the ids of ``MARK`` between them. A block that may hold an added
    token such as ``<|endoftext|>`` keeps its case, and its words stay whole. When
    more than ``limit`` parts are known, those not used since the last time go.
    """

    def __init__(self, path: str, limit: int = 600_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.limit = limit
        self.full, self.plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(False, use_regex=False)])
        vocabulary = self.full.get_vocab()
        self.closes_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.mark = self._encode(self.full, MARK)
        self.added = [token.content.lower().encode() for token in self.full.get_added_tokens_decoder().values()]
        self.hashes, self.used = np.zeros(0, np.uint64), np.zeros(0, bool)
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    @staticmethod
    def _encode(tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def _latin(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for lower-case Latin words, whose last id always closes a word."""
        ids = self._encode(self.plain, " ".join(parts))
        return ids, np.diff(np.flatnonzero(self.closes_word[ids]), prepend=-1)

    def _any(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for parts that do not hold ``MARK``."""
        size, ids = len(self.mark), self._encode(self.full, "".join(f"{part} {MARK} " for part in parts))
        ends = np.flatnonzero(np.logical_and.reduce([ids[k : len(ids) - size + 1 + k] == self.mark[k] for k in range(size)]))
        starts = np.concatenate(([0], ends[:-1] + size))
        return ids[ranges(starts, ends - starts)], ends - starts

    def _one(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for a single part of any kind."""
        ids = self._encode(self.full, parts[0])
        return ids, np.array([len(ids)])

    def _learn(self, parts: list[str], hashes: np.ndarray) -> None:
        """Add the ids of parts whose hashes are not known yet."""
        kinds = np.array([0 if LATIN(part) else 2 if MARK in part else 1 for part in parts])
        found = []
        for kind, encode, step in ((0, self._latin, 500), (1, self._any, 500), (2, self._one, 1)):
            own = np.flatnonzero(kinds == kind)
            found += [(hashes[own[at : at + step]], *encode([parts[k] for k in own[at : at + step]])) for at in range(0, len(own), step)]
        new, ids, size = map(np.concatenate, zip(*found, strict=True))
        if len(self.hashes) + len(new) > self.limit:
            kept = self.used
            self.ids = self.ids[ranges(self.first[kept], self.size[kept])]
            self.hashes, self.size = self.hashes[kept], self.size[kept]
            self.first, self.used = np.cumsum(self.size) - self.size, np.zeros(len(self.size), bool)
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate((self.ids, ids))
        order = np.argsort(every := np.concatenate((self.hashes, new)), kind="stable")
        self.hashes, self.first, self.size, self.used = every[order], np.concatenate((self.first, first))[order], np.concatenate(
            (self.size, size))[order], np.concatenate((self.used, np.ones(len(new), bool)))[order]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of hashes in the table, and which of them are there."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def encode(self, block: Block, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, ``end_id`` behind each, and the offsets of the texts among them."""
        low, offsets = lowered(block.data), block.offsets
        raw = low.tobytes()
        if any(token in raw for token in self.added):
            raw = block.data.tobytes()
            starts, ends = word_spans(block.data, offsets)
            hashes = byte_hashes(block.data, starts, ends)
        else:
            starts, ends = part_spans(low, offsets)
            hashes = byte_hashes(low, starts, ends)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        at, known = self._find(distinct)
        self.used[at[known]] = True
        if not known.all():
            new = example[~known]
            self._learn([raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)], distinct[~known])
            at, known = self._find(distinct)
        at = at[which]
        size = self.size[at]
        text = np.searchsorted(offsets, starts, "right") - 1
        before = np.concatenate(([0], np.cumsum(size)))
        out = np.full(before[-1] + len(offsets) - 1, end_id, np.int32)
        out[ranges(before[:-1] + text, size)] = self.ids[ranges(self.first[at], size)]
        return out, before[np.searchsorted(starts, offsets)] + np.arange(len(offsets))


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """The worker's encoder for a tokenizer file."""
    return TokenIds(path)
