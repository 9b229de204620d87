"""How many tokens a text has under a SentencePiece BPE model, without its ids.

The characters of a text start as one symbol each. A heap holds the adjacent
pairs that the model has a piece for; the best one is merged and its new
neighbours join the heap, until none is left. Every merge removes one symbol,
so the count is the symbols at the start minus the merges. Characters that the
model has no piece for count as their UTF-8 bytes.

No piece holds a word's end and the next word's start, so merges stay inside
words and the counts of frequent words are kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huarache.llm.text import id_text

MODEL_FILE = "piece_bpe_32k.model"
MOST_TOKENS = 4096
KEPT_WORDS = 1 << 18
KEPT_CHARS = 32

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_WORD_ACROSS = re.compile(f"[^{SPACE}]{SPACE}")


class PieceCounter:
    """Counts tokens by the pieces and scores of a serialized model."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._model.get_piece_size())
        if not any(map(self._model.is_byte, ids)):
            raise ValueError("the model must have byte pieces for unknown characters")
        plain = [i for i in ids if not (self._model.is_byte(i) or self._model.is_control(i) or self._model.is_unknown(i))]
        self._rank = {self._model.id_to_piece(i): -self._model.get_score(i) for i in plain}
        if any(map(_WORD_ACROSS.search, self._rank)):
            raise ValueError("the model has pieces that go across words")
        self._chars = {piece for piece in self._rank if len(piece) == 1}
        self._kept = lru_cache(KEPT_WORDS)(self._merge)

    def count(self, text: str) -> int:
        words = _WORD.findall(self._model.normalize(text))
        return sum([self._kept(w) if len(w) <= KEPT_CHARS else self._merge(w) for w in words])

    def _merge(self, word: str) -> int:
        rank = self._rank
        size = len(word)
        end = list(range(1, size + 1))  # where the symbol that starts here ends; 0 once merged away
        before = list(range(-1, size))  # where the symbol before this one starts
        heap = [(rank[pair], i, i + 1, i + 2) for i in range(size - 1) if (pair := word[i : i + 2]) in rank]
        heapify(heap)
        merges = 0
        while heap:
            _, i, j, k = heappop(heap)
            if end[i] != j or end[j] != k:
                continue  # one of the two has been merged since
            merges += 1
            end[i], end[j], before[k] = k, 0, i
            if k < size and (found := rank.get(word[i : end[k]])) is not None:
                heappush(heap, (found, i, k, end[k]))
            h = before[i]
            if h >= 0 and (found := rank.get(word[h:k])) is not None:
                heappush(heap, (found, h, i, k))
        if self._chars.issuperset(word):
            return size - merges
        return size - merges + sum(len(c.encode()) - 1 for i, c in enumerate(word) if c not in self._chars and end[i] == i + 1)


def token_counts(docs: DataFrame, tokenizer_dir: str | None = None, most_tokens: int = MOST_TOKENS) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    Counts whole texts (null: empty) without begin and end tokens. Repeated
    rows are returned as often as given.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())  # about 0.5 MB, whatever the corpus

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(model.value)
        for batch in batches:
            texts = batch["text"].fillna("")
            n_tokens = texts.map(counter.count).astype("int64")
            n_bytes = texts.map(lambda t: len(t.encode())).astype("int64")
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens, "over_limit": n_tokens > most_tokens})

    found = docs.select(id_text("doc_id"), "text").mapInPandas(run, "doc_id string, n_bytes long, n_tokens long, over_limit boolean")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
