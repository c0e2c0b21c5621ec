"""Token ids of texts by a word-level BPE vocabulary file.

Words repeat far more often than they are new, so a process keeps the ids of
the short words that it has met. A text's new words of plain Latin letters go
together through a byte-pair encoder loaded with the same vocabulary, which
takes a small part of the time; all others go to the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

LATIN_END = "ɐ"
SHORT = 32  # characters of a word that is worth keeping
# str.split() takes these for white space, the tokenizer doesn't.
NOT_SPACE = "\x1c\x1d\x1e\x1f"


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's content; by default word_bpe_49k.json of the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def byte_of_letter() -> dict[str, int]:
    """Printable stand-ins for bytes in byte-level vocabularies: printable bytes stand for themselves, others follow from 256."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def latin_letters(kind: str) -> str:
    """The characters before LATIN_END of a general category, as part of a regular expression's set."""
    return "".join(re.escape(c) for c in map(chr, range(ord(LATIN_END))) if unicodedata.category(c).startswith(kind))


class WordIds(dict):
    """Maps words without white space to their ids, as bytes of `width` each; keeps those of at most `most` short words."""

    def __init__(self, vocabulary: str, most: int = 400_000):
        super().__init__()
        self.most = most
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        size = self.tokenizer.get_vocab_size()
        self.width = 2 if size <= 1 << 16 else 4
        self.bytes_of = [i.to_bytes(self.width, "little") for i in range(size)]
        content = json.loads(vocabulary)
        special = {t["id"] for t in content["added_tokens"]}
        letters, ranks = byte_of_letter(), {}
        for token, i in content["model"]["vocab"].items():
            if i not in special:
                end = len(token) > 4 and token.endswith("</w>")
                ranks[bytes(letters[c] for c in (token[:-4] if end else token)) + b" " * end] = i
        # No piece has white space, so a space marks its end.
        self.encode_pieces = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.ends = np.zeros(size, dtype=bool)
        self.ends[[i for token, i in ranks.items() if len(token) > 1 and token.endswith(b" ")]] = True
        pattern = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = re.compile(pattern.replace(r"\p{L}", latin_letters("L")).replace(r"\p{N}", latin_letters("N"))).findall

    def new(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words that aren't kept."""
        latin = [w for w in words if max(w) < LATIN_END]
        out = {w: self.by_tokenizer(w) for w in words if max(w) >= LATIN_END} if len(latin) < len(words) else {}
        pieces = [[w] if w.isalpha() else self.pieces(w) for w in map(str.lower, latin)]
        ids = np.array(self.encode_pieces(" ".join([p for own in pieces for p in own] + [""])), dtype=f"<u{self.width}")
        ends = np.flatnonzero(self.ends[ids])[np.cumsum([len(own) for own in pieces], dtype=np.int64) - 1] + 1
        raw, start = ids.tobytes(), 0
        for word, end in zip(latin, (ends * self.width).tolist(), strict=True):
            out[word] = raw[start:end]
            start = end
        return out

    def by_tokenizer(self, text: str) -> bytes:
        return b"".join([self.bytes_of[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(c in text for c in NOT_SPACE):
            return self.by_tokenizer(text)
        words = text.split()
        ids = list(map(self.get, words))
        if None in ids:
            new = self.new(list({w for w, i in zip(words, ids, strict=True) if i is None}))
            ids = [new[w] if i is None else i for w, i in zip(words, ids, strict=True)]
            if len(self) + len(new) > self.most:
                self.clear()
            self.update({w: i for w, i in new.items() if len(w) <= SHORT})
        return b"".join(ids)

    def numbers(self, raw: bytes) -> np.ndarray:
        return np.frombuffer(raw, dtype=f"<u{self.width}")


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """The encoder of this process, kept with the words that it has met for later tasks."""
    return WordIds(vocabulary)
