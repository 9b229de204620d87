import os
import random

import pytest
import sentencepiece

from huarache.llm import piece_count


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], piece_count.MODEL_FILE), "rb") as file:
        return file.read()


def test_counts_equal_the_library(model):
    draw = random.Random(6)
    pieces = ["the", " the", "  ", "\n", "\t", "é", "漢字", "👟", "!?", "\x00", "<s>", "</s>", "<unk>", "<0x41>", "▁", "▁▁a", "ﬁ", "\u200b", "e\u0301"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(1500)]
    texts += ["", " ", "a" * 5000, " " * 5000, "ab " * 5000, "漢" * 3000]
    library, counter = sentencepiece.SentencePieceProcessor(model_proto=model), piece_count.PieceCounter(model)
    assert [counter.count(t) for t in texts] == [len(ids) for ids in library.encode(texts)]


def test_every_row_is_counted(documents, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(1, "Zapatos de niño"), (1, "Zapatos de niño"), (2, None), (3, ""), (None, "x"), (4, "one two " * 3000)]
    found = piece_count.token_counts(documents(rows)).collect()
    counts = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in rows]
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(map(tuple, found), key=key) == sorted(((*c, c[2] > 4096) for c in counts), key=key)
    assert piece_count.token_counts(documents([])).count() == 0
