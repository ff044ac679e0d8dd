"""Token ids of whole texts, for functions that run inside Spark tasks."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

#: Distinct words whose ids a Python worker keeps, and the longest of them.
WORDS_KEPT = 400_000
LONGEST_KEPT = 64
#: So many are kept at first sight, later ones when they come again: many words come only once.
KEPT_AT_ONCE = 150_000
SEEN_SLOTS = 1 << 22
#: With this pattern letters never share a token with the punctuation behind them.
LETTERS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_ENCODERS: dict[str, Callable[[bytes], bytes]] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in ``folder``, which is ``$TOKENIZER_DIR`` unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _WordIds(dict):
    """Ids of every word met so far, as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space: no token reaches across it, so the ids
    of a text are those of its words. Corpora repeat their words, and looking one
    up is much cheaper than tokenizing it again. Where the tokenizer allows it, a word
    with capitals or a mark behind it is put together from its lower-case form and the mark.
    """

    def __init__(self, tokenizer: Tokenizer, spec: dict):
        super().__init__()
        self.seen = bytearray(SEEN_SLOTS)
        self.tokenizer = self.plain = tokenizer
        steps = (spec.get("normalizer") or {}).get("normalizers", [])
        if {x["type"] for x in steps} == {"NFC", "Replace", "Lowercase"}:
            # Latin letters below U+0250 are in normal form: lower case is all that is left to do
            self.plain = Tokenizer.from_str(json.dumps(spec))
            self.plain.normalizer = normalizers.Sequence([])
        self.specials = {x["content"][:2] for x in spec.get("added_tokens", [])}
        cuts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        apart = cuts[0].get("pattern") == {"Regex": LETTERS_APART} and cuts[0].get("invert")
        self.marks = ".,;:!?" if apart else ""
        # then a word of letters is one piece, which the model can take without the steps before it
        self.model, self.letters = None, {}
        if apart and [(x["type"], x.get("add_prefix_space"), x.get("use_regex")) for x in cuts[1:]] == [("ByteLevel", False, False)]:
            as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            self.model, self.letters = tokenizer.model, {x: as_bytes.pre_tokenize_str(chr(x))[0][0] for x in range(128, 0x250)}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self.plain is not self.tokenizer and max(text) < "ɐ" and not any(x in text for x in self.specials):
            lower = text.lower()
            if lower[-1] in self.marks and lower[-2:-1].isalpha():
                ids = self[lower[:-1].encode()] + self[lower[-1].encode()]
            elif lower != text:
                ids = self[lower.encode()]
            elif self.model is not None and text.isalpha():
                ids = np.array([x.id for x in self.model.tokenize(text.translate(self.letters))], "<u4").tobytes()
            else:
                ids = np.array(self.plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < WORDS_KEPT and len(word) <= LONGEST_KEPT:
            slot = hash(word) % SEEN_SLOTS
            if len(self) < KEPT_AT_ONCE or self.seen[slot]:
                self[word] = ids
            self.seen[slot] = 1
        return ids


def encoder(path: str) -> Callable[[bytes], bytes]:
    """A function from UTF-8 text to its ids (little-endian unsigned 32-bit), kept by the worker."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        if ids(" a\n b ") == ids("a") + ids("b"):
            with open(path, encoding="utf-8") as file:
                lookup = _WordIds(tokenizer, json.load(file)).__getitem__
            _ENCODERS[path] = lambda text: b"".join(map(lookup, text.split()))
        else:
            _ENCODERS[path] = lambda text: np.array(ids(text.decode()), "<u4").tobytes()
    return _ENCODERS[path]


def forget_words() -> None:
    """Free what this worker keeps for tokenizing, at the start of other work that needs the memory."""
    _ENCODERS.clear()
