"""Words as units of tokenization: each distinct word of a corpus is encoded once.

Byte-pair tokenizers that keep a space with the word behind it never join a word
with the next across a space between two visible characters. What they give for a
text is what they give for its words in a row.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np

from claimlens.llm.texthash import Bytes

#: How byte-level BPE of this family splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: First bytes of characters outside ASCII among which are spaces; words are not parted next to these.
MAY_BE_SPACE = np.zeros(256, bool)
MAY_BE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def word_starts(text: Bytes) -> np.ndarray:
    """Where texts begin, and each space with a visible character on both sides."""
    data, last = text.data, len(text.data) - 1
    space = np.flatnonzero(data == 32)
    space = space[(space > 0) & (space < last)]
    before, after = data[space - 1], data[space + 1]
    sure = (before > 32) & (after > 32) & ~MAY_BE_SPACE[after] & ((before < 128) | ~(MAY_BE_SPACE[data[space - 2]] | MAY_BE_SPACE[data[space - 3]]))
    starts = np.sort(np.concatenate([text.starts[:-1][np.diff(text.starts) > 0], space[sure]]), kind="stable")
    return starts[np.diff(starts, prepend=-1) > 0]


class SeenWords:
    """Numbers distinct words in the order in which they first occur."""

    def __init__(self) -> None:
        self.hashes = np.empty(0, np.uint64)  # sorted
        self.numbers = np.empty(0, np.int64)

    def __len__(self) -> int:
        return len(self.hashes)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, and where the new ones first stand, in the order of their numbers."""
        words, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, words)
        new = np.flatnonzero(self.hashes[np.minimum(at, len(self) - 1)] != words) if len(self) else np.arange(len(words))
        numbers = np.arange(len(self), len(self) + len(new))
        self.numbers = np.insert(self.numbers, at[new], numbers)
        self.hashes = np.insert(self.hashes, at[new], words[new])
        return self.numbers[np.searchsorted(self.hashes, words)][which], first[new]


class Lists:
    """Short lists of numbers, one behind the other, that grow in number."""

    def __init__(self, kind: type) -> None:
        self.values, self.starts = np.empty(0, kind), np.zeros(1, np.int64)

    def append(self, values: np.ndarray, counts: np.ndarray) -> None:
        self.values = np.concatenate([self.values, values.astype(self.values.dtype, copy=False)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists with these numbers joined, and where each one begins in the result (with the end)."""
        starts, lengths = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.values[np.repeat(starts - ends + lengths, lengths) + np.arange(total)], np.append(ends - lengths, total)


def byte_level_tokens(path: str) -> dict[bytes, int]:
    """The id of every token in a byte-level vocabulary file, by its bytes; special tokens are left out."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content.get("added_tokens", [])}
    # The file writes bytes as characters: printable ones as themselves, the others from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in special}


class WordCoder:
    """Encodes words, many at once. ``tokens`` has the bytes of each id."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes]):
        self.encode, self.tokens, self.sizes = encode, tokens, np.array([len(t) for t in tokens], np.int64)

    def ids_of(self, raw: bytes, begin: np.ndarray, end: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of ``raw``, one word after the other, and how many ids each has.

        Words are joined into one text and parted again by the lengths of their tokens.
        Those marked ``alone`` may begin or end with white space and are encoded by
        themselves. A word whose tokens don't give its bytes again has no ids.
        """
        places = list(zip(begin.tolist(), end.tolist(), strict=True))
        together = np.flatnonzero(~alone)
        joined = b"".join([raw[slice(*places[i])] for i in together.tolist()])
        ids = self.encode(joined.decode()) if joined else []
        if b"".join([self.tokens[i] for i in ids]) != joined:
            ids, together, alone = [], together[:0], np.ones(len(places), bool)
        ids, counts = np.array(ids, np.uint32), np.zeros(len(places), np.int64)
        counts[together] = np.diff(np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(end[together] - begin[together]), side="right"), prepend=0)
        apart = []
        for i in np.flatnonzero(alone).tolist():
            word = raw[slice(*places[i])]
            own = self.encode(word.decode())
            apart.append(own if b"".join([self.tokens[t] for t in own]) == word else [])
            counts[i] = len(apart[-1])
        mine = np.repeat(alone, counts)
        out = np.empty(len(mine), np.uint32)
        out[~mine], out[mine] = ids, np.fromiter(chain.from_iterable(apart), np.uint32)
        return out, counts


@lru_cache(maxsize=1)
def byte_level_coder(path: str) -> WordCoder:
    """Encodes with a byte-level vocabulary file; strings of special tokens are ordinary text."""
    import tiktoken

    ranks = byte_level_tokens(path)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return WordCoder(tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary, tokens)


@lru_cache(maxsize=1)
def piece_coder(path: str) -> WordCoder:
    """Encodes with a sentencepiece model, which writes spaces as U+2581 and puts one before each text; here texts bring that space along."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    single = [model.is_byte(i) for i in range(len(names))]
    hidden = [model.is_control(i) or model.is_unknown(i) for i in range(len(names))]
    tokens = [b"" if h else bytes([int(n[1:-1], 16)]) if b else n.replace("\u2581", " ").encode() for n, b, h in zip(names, single, hidden, strict=True)]
    return WordCoder(lambda text: model.encode(text[1:], num_threads=1), tokens)
