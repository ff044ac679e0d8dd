"""A small made-up corpus with odd rows, and plain versions of what operators compute."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start long, hashes string"


def invented(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéßñ", k=rng.randint(1, 6))) + rng.choice(["", "", ",", ".\n"]) for _ in range(words))


def rows() -> list[tuple]:
    """Documents with NULL, empty, blank, very long, equal, nearly equal and overlapping texts.

    The last two columns are extra, with names that operators use inside.
    """
    texts = [None, "", " \n\t ", "one", "two words", "日本 語 text", "a\n\n\n\n\nb"]
    texts += [invented(i, 20 + 17 * i) for i in range(30)]
    texts += [texts[20], texts[20], texts[21] + " and a little more", "before " + texts[22]]
    texts += [invented(90, 60) + " " + " ".join(texts[25].split()[40:80]), invented(91, 30_000)]
    texts += ["Head\nof the page\nwith a menu\n" + invented(100 + i, 30) for i in range(6)]
    return [(3 * i + 1, x, "en", None if i % 7 == 0 else f"s{i % 3}", len(x or ""), i, "x") for i, x in enumerate(texts)]


def shingles(text: str | None) -> set:
    words = WORD.findall(text or "")
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def similarity(one: set, other: set) -> float:
    return len(one & other) / len(one | other) if one or other else 0.0
