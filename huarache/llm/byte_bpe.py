"""Byte-level BPE by tree reduction: encode pieces of a text, then join neighbours.

A text is halved until its parts are short, the parts are encoded, and
neighbours are joined on the way up. Only tokens near the cut can differ from
those of the whole, so joining re-encodes a window around the cut and keeps
the rest. The window grows until both its ends stand where a word ends and
white space begins: the split pattern never matches across such a place, so
tokens outside the window are those of the whole text. Decoding joins bytes
up the same tree. A text of a few hundred words is halved and joined like a long one, and no
call sees more than a part or a window.

Runs of white space longer than ``RUN_CHARS`` are encoded apart: the pattern
always takes such a run as one piece, but for its last character if text
follows, and its search ahead would need memory for every character.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huarache.llm.text import id_text

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 1024
WINDOW_CHARS = 64
RUN_CHARS = 4096

_WORD_END = re.compile(r"(?<=\S)(?=[ \n])")
_LONG_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % RUN_CHARS)


class ByteBpe:
    """Encodes and decodes by the ranks in the lines of a ``.tiktoken`` file."""

    def __init__(self, ranks: bytes, part_chars: int = PART_CHARS):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._codec = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(t): int(n) for t, n in pairs}, special_tokens={}
        )
        self._part = part_chars

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text, as unsigned 32-bit integers."""
        ids, at = [], 0
        for run in _LONG_RUN.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += [self._encode(text[at : run.start()]), self._codec._encode_single_piece(text[run.start() : end])]
            at = end
        return np.concatenate([*ids, self._encode(text[at:])]).astype(np.uint32)

    def _encode(self, text: str) -> np.ndarray:
        if len(text) <= self._part:
            return np.array(self._codec.encode_ordinary(text), np.uint32)
        middle = len(text) // 2
        return self._join(text, middle, self._encode(text[:middle]), self._encode(text[middle:]))

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._part:
            return self._codec.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _join(self, text: str, cut: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        reach = WINDOW_CHARS
        while True:
            start, end = max(0, cut - reach), min(len(text), cut + reach)
            first = _WORD_END.search(text, start, cut) if start else None
            last = None
            for last in _WORD_END.finditer(text, cut + 1, end) if end < len(text) else ():
                pass
            if (first or not start) and (last or end == len(text)):
                break
            reach *= 2
        start, end = first.start() if first else 0, last.start() if last else len(text)
        kept_left = self._tokens_over(left[::-1], len(text[start:cut].encode()))
        kept_right = self._tokens_over(right, len(text[cut:end].encode()))
        window = np.array(self._codec.encode_ordinary(text[start:end]), np.uint32)
        return np.concatenate([left[: len(left) - kept_left], window, right[kept_right:]])

    def _tokens_over(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many of the first ids make up ``n_bytes`` bytes."""
        count = 0
        while n_bytes > 0:
            n_bytes -= len(self._codec.decode_single_token_bytes(int(ids[count])))
            count += 1
        return count


def round_trips(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` for every row of ``docs``.

    Each whole text (null: empty) is encoded and its ids decoded again; the
    digests are of the ids as little-endian 32-bit integers and of the
    decoded bytes. Repeated rows are returned as often as given.
    """

    def digests(text: str, codec: ByteBpe) -> tuple[int, str, str]:
        ids = codec.encode(text)
        return len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()

    return _per_text(docs, tokenizer_dir, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text; none for null."""
    return _per_text(docs, tokenizer_dir, lambda text, codec: (codec.encode(text).tolist(),), "ids array<int>")


def _per_text(docs: DataFrame, tokenizer_dir: str | None, of_text, columns: str) -> DataFrame:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # about 1 MB, whatever the corpus
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = ByteBpe(ranks.value)
        for batch in batches:
            found = pd.DataFrame([of_text(text or "", codec) for text in batch["text"]], columns=names)
            yield pd.concat([batch[["doc_id"]], found], axis=1)

    found = docs.select(id_text("doc_id"), "text").mapInPandas(run, f"doc_id string, {columns}")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
