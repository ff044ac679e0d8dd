"""Counting the tokens of a unigram tokenizer without making them.

A unigram tokenizer splits a text into the vocabulary pieces with the highest sum
of scores. For the count alone it is enough to carry, along the text, the best
score and its number of pieces. An Aho-Corasick automaton lists the pieces that end
at each character, longest first. As in the tokenizer, the first of equal scores
wins, so the longest piece does.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.storage import read_table
from tillroll.llm.tokens import tokenizer_path

SPACE = "▁"
#: What an unknown character scores below the vocabulary's lowest piece.
UNKNOWN_PENALTY = 10.0
#: Distinct words whose counts a Python worker keeps, and the longest of them: about 60 MB, 100 MB at most.
WORDS_KEPT = 500_000
LONGEST_KEPT = 64
_COUNTERS: dict[str, "WordCounts"] = {}


def scored_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with their log-probabilities.

    Unigram files have them. Byte-pair files only number their pieces in order of their
    merges, most frequent first: there the piece of rank r gets ``-log(r + 1)``, as by Zipf's
    law. Control and byte pieces are left out.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return with_probabilities(pieces)


def with_probabilities(pieces: list[tuple[str, float]]) -> list[tuple[str, float]]:
    """``pieces`` as they are, unless their scores only count down by one."""
    merges = len(pieces) > 1 and all(one - other == 1 for (_, one), (_, other) in zip(pieces, pieces[1:]))
    return [(piece, -math.log(rank + 1)) for rank, (piece, _) in enumerate(pieces, 1)] if merges else pieces


class WordCounts(dict):
    """Pieces of each word met so far. A word carries the mark of the space before it."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        """Tokens of one word; an unknown character counts as its UTF-8 bytes."""
        best: list[tuple[float, int] | None] = [(0.0, 0), *[None] * len(word)]
        found: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.matches.iter(word):
            found[end].append(match)
        for end, ending in enumerate(found, 1):
            for length, score in ending:
                before, pieces = best[end - length]
                if best[end] is None or before + score > best[end][0]:
                    best[end] = (before + score, pieces + 1)
            if not ending or ending[-1][0] > 1:
                before, pieces = best[end - 1]
                if best[end] is None or before + self.unknown > best[end][0]:
                    best[end] = (before + self.unknown, pieces + len(word[end - 1].encode()))
        return best[-1][1]

    def __missing__(self, word: str) -> int:
        pieces = self.count(SPACE + word.replace(" ", SPACE))
        if len(self) < WORDS_KEPT and len(word) <= LONGEST_KEPT:  # frequent words come early
            self[word] = pieces
        return pieces

    def text(self, text: str) -> int:
        """Tokens of a text. Spaces part words; other white space is text like any other."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        return sum(map(self.__getitem__, text[text[0] == " ":].split(" ")))


def token_count(text: Column, path: str) -> Column:
    """Number of unigram tokens of each text, with the vocabulary file at ``path``; NULL or empty: 0."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if path not in _COUNTERS:
            _COUNTERS[path] = WordCounts(scored_vocabulary(path))
        return texts.map(lambda x: _COUNTERS[path].text(x or "")).astype("int64")

    return count(text)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram tokens of every document, for budgets and mixes."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", token_count(F.col("text"), tokenizer_path("piece_bpe_32k.model")).alias("n_tokens"))
