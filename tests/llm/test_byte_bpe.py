import base64
import hashlib
import os
import random

import pytest
import tiktoken

from huarache.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(ranks):
    merges = {base64.b64decode(t): int(n) for t, n in (line.split() for line in ranks.splitlines())}
    return tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def made_up_texts():
    draw = random.Random(11)
    pieces = ["the", " the", "'", "'re", "re ", "12", "  ", "\n", "\n\n ", "é", "漢字", "👟", "!?", "\u00a0", "\x1c", "aaaaaaaaaa", "\r\n", "<|endoftext|>"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 400))) for _ in range(250)]
    return [*texts, " " * 3000, "ab" * 4000, "漢" * 3000, "we're " * 900]


def test_joined_parts_equal_the_whole(ranks, library):
    for part in (1, 7, 100):
        codec = byte_bpe.ByteBpe(ranks, part_chars=part)
        for text in made_up_texts():
            ids = codec.encode(text)
            assert ids.tolist() == library.encode_ordinary(text), (part, text[:60])
            assert codec.decode(ids) == text.encode()


def test_long_runs_of_white_space(ranks, library):
    codec = byte_bpe.ByteBpe(ranks)
    for text in ("a" + " " * 9000 + "b", " " * 9000, "\n" * 9000 + "'re", "x" + "\u2003" * 5000 + "\t" + "y" + " " * 5000 + "\n"):
        assert codec.encode(text).tolist() == library.encode_ordinary(text)
    text = "a" + " " * 2_000_000 + "b"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_digests_of_every_row(documents, library):
    rows = [(1, "We're here."), (1, "We're here."), (2, None), (3, ""), (None, "x"), (5, "long text " * 30_000)]
    found = byte_bpe.round_trips(documents(rows)).collect()
    key = lambda r: (r[0] or 0, r[1])
    expected = []
    for doc_id, text in rows:
        ids = library.encode_ordinary(text or "")
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        expected.append((doc_id, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert byte_bpe.round_trips(documents([])).count() == 0


def test_ids_of_every_row(documents, library):
    found = {r.doc_id: r.ids for r in byte_bpe.encoded(documents([(1, "a b"), (2, None)])).collect()}
    assert found == {1: library.encode_ordinary("a b"), 2: []}
