"""Token ids of many texts from a tokenizer file of the word-end BPE kind.

Such tokenizers (normalised to NFC and lower case, split into letters, single
digits and other signs, with a suffix on the last piece of each word) never
join what white space parts. Each distinct word of a batch is therefore
encoded once and kept for later batches, and texts are put together from the
ids of their words. The file's added tokens are words of their own wherever
they stand. The ids equal those of the ``tokenizers`` library, which
needs many times as long for running text.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata

import numpy as np

from cohortlab.llm.textscan import WHITE_SPACE, span_hashes, word_bounds

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
OTHER_BLANKS = r"[\x85\xa0  -     　]"
SUFFIX = "</w>"
MOST_KEPT = 250_000  # words, about 100 MB

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_STOP = np.array([chr(b) in ".,;:!?" for b in range(256)])


def _byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in byte-level vocabularies: printable
    bytes stand for themselves, the others for the signs from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class WordTokenizer:
    """Encodes UTF-8 text held in byte arrays with the vocabulary of a file."""

    def __init__(self, path: str):
        import regex
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, special = content["model"], {t["content"] for t in content["added_tokens"]}
        if model["type"] != "BPE" or model["end_of_word_suffix"] != SUFFIX:
            raise ValueError(f"{path}: not a BPE vocabulary with word ends")
        if any(t[k] for t in content["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError(f"{path}: added tokens that do not match as they are written")
        self._added = {t["content"].encode(): t["id"] for t in content["added_tokens"]}
        self._any_added = re.compile(b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True))))
        sign = _byte_signs()
        ranks = {}
        for token, number in model["vocab"].items():
            if token not in special:
                ends = token.endswith(SUFFIX) and token != SUFFIX
                word = bytes(sign[c] for c in (token[:-len(SUFFIX)] if ends else token))
                ranks[word + b" " * ends] = number  # a blank marks the word's end
        self._encode = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._line = ranks[b"\n"]
        self._split, self._blanks = regex.compile(SPLIT), regex.compile(OTHER_BLANKS)
        self._forget()

    def _forget(self) -> None:
        """Keep the added tokens alone."""
        ends = np.cumsum([0, *map(len, self._added)])
        known = span_hashes(np.frombuffer(b"".join(self._added), np.uint8), ends[:-1], ends[1:])
        order = np.argsort(known)
        self._known, self._at, self._size = known[order], order, np.ones(len(order), int)
        self._pool = np.array(list(self._added.values()), np.uint32)

    def _added_bounds(self, raw: bytes, offsets: np.ndarray) -> list[int]:
        """Where the added tokens in the texts begin and end."""
        if not any(token in raw for token in self._added):
            return []
        return [int(a) + at for a, b in zip(offsets[:-1], offsets[1:])
                for found in self._any_added.finditer(raw[a:b]) for at in found.span()]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the number of ids of each."""
        text = self._blanks.sub(" ", (b"\n".join(words) + b"\n").decode())
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        ids = np.array(self._encode(self._split.sub(r"\g<0> ", text)), np.uint32)
        ends = np.flatnonzero(ids == self._line)
        return ids[ids != self._line], np.diff(ends, prepend=-1) - 1

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, sizes = self._encode_words(words)
        at = len(self._pool) + np.cumsum(sizes) - sizes
        known = np.concatenate([self._known, hashes])
        order = np.argsort(known, kind="stable")
        self._known = known[order]
        self._at = np.concatenate([self._at, at])[order]
        self._size = np.concatenate([self._size, sizes])[order]
        self._pool = np.concatenate([self._pool, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): the ids of all texts in a row and where each begins."""
        raw = data.tobytes()
        cuts = np.flatnonzero(_LETTER[data[:-1]] & _STOP[data[1:]]) + 1
        cuts = np.concatenate([cuts, np.array(self._added_bounds(raw, offsets), int)])
        starts, ends, first = word_bounds(data, offsets, WHITE_SPACE, cuts)
        distinct, example, which = np.unique(span_hashes(data, starts, ends),
                                             return_index=True, return_inverse=True)
        if len(self._known) + len(distinct) > MOST_KEPT:
            self._forget()
        at = np.searchsorted(self._known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self._known)
        new[inside] = self._known[at[inside]] != distinct[inside]
        if new.any():
            self._learn(distinct[new], [raw[a:b] for a, b in zip(
                starts[example[new]].tolist(), ends[example[new]].tolist())])
            at = np.searchsorted(self._known, distinct)
        size = self._size[at][which] if len(which) else np.zeros(0, int)
        done = np.concatenate([[0], np.cumsum(size)])
        source = np.repeat(self._at[at][which] - done[:-1], size) if len(which) else done[:0]
        return self._pool[source + np.arange(done[-1])], done[first]


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per process."""
    return WordTokenizer(path)
