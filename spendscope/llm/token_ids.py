"""Token ids of many texts at once, with each distinct word tokenised a single time."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendscope.llm.token_counts import splits_at_spaces

#: White space that is no single space or line feed between words; a text that has any is tokenised whole.
_ODD_SPACE = (
    r"[\x00\t\r\x0b\x0c\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
    r"|[ \n][ \n]|[ \n]$|^[ \n]"
)
_JOINED = 2000
_MEMO = 3 << 18


class TokenIds:
    """Encodes texts with a vocabulary file of the library tokenizers, adding no special tokens."""

    def __init__(self, data: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(data.decode())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = splits_at_spaces(json.loads(data))
        self._forget()
        if self._by_word:
            starts = [i for token, i in self._tokenizer.get_vocab().items() if token[0] in "ĠĊ"]
            self._opens = np.zeros(self._tokenizer.get_vocab_size() + 1, dtype=bool)
            self._opens[starts] = True

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._ids, self._sizes = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each one has."""
        ids = [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.concatenate([np.empty(0, np.uint32), *(np.array(x, dtype=np.uint32) for x in ids)]), sizes

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that begin with a space or line feed, or stand at the start of a text.

        Many words form one text.  Each then begins with a token that begins
        with white space, which shows where its tokens start.
        """
        bare = np.fromiter((w[0] not in " \n" for w in words), bool, len(words))
        lined = ["\n" + w if b else w for w, b in zip(words, bare.tolist())]
        ids, _ = self._whole(["".join(lined[i : i + _JOINED]) for i in range(0, len(lined), _JOINED)])
        opens = np.flatnonzero(self._opens[ids])
        if len(opens) != len(words):
            return self._whole(words)
        sizes = np.diff(opens, append=len(ids)) - bare
        keep = np.ones(len(ids), dtype=bool)
        keep[opens[bare]] = False
        return ids[keep], sizes

    def _known(self, words: list[str]) -> np.ndarray:
        """Where ``_sizes`` holds each of the distinct words; those not met before are tokenised first."""
        if len(self._place) > _MEMO:
            self._forget()
        new = [w for w in words if w not in self._place]
        if new:
            ids, sizes = self._words(new)
            self._place.update(zip(new, range(len(self._sizes), len(self._sizes) + len(new))))
            self._ids, self._sizes = np.concatenate([self._ids, ids]), np.concatenate([self._sizes, sizes])
        return np.fromiter(map(self._place.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (no nulls) in a row, and the number of ids of each text."""
        if not self._by_word:
            return self._whole(texts.to_pylist())
        odd = np.asarray(pc.match_substring_regex(texts, _ODD_SPACE), dtype=bool) | (np.asarray(pc.binary_length(texts)) == 0)
        sizes = np.zeros(len(texts), dtype=np.int64)
        parts = []
        for whole in (True, False):
            chosen = np.flatnonzero(odd == whole)
            some = texts.take(pa.array(chosen))
            if whole:
                ids, sizes[chosen] = self._whole(some.to_pylist())
            elif len(chosen):
                ids, sizes[chosen] = self._plain(some)
            else:
                ids = np.empty(0, np.uint32)
            parts.append(ids)
        if not odd.any():
            return parts[1], sizes
        out = np.empty(int(sizes.sum()), dtype=np.uint32)
        own = np.repeat(odd, sizes)
        out[own], out[~own] = parts
        return out, sizes

    def _plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\x00 "), "\n", "\x00\n")
        split = pc.split_pattern(marked, "\x00")
        coded = split.flatten().dictionary_encode()
        places = self._known(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        starts, lengths = (np.cumsum(self._sizes) - self._sizes)[places], self._sizes[places]
        ends = np.cumsum(lengths)
        out = self._ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]
        return out, np.diff(np.concatenate([[0], ends])[split.offsets.to_numpy()])


@lru_cache(maxsize=2)
def token_ids(data: bytes) -> TokenIds:
    """The encoder for a vocabulary file of this content, made once in each process."""
    return TokenIds(data)
