import hashlib
import re

import numpy as np

from huarache.llm import personal_data
from huarache.llm.jobs import document_personal_data
from huarache.llm.labelled_contacts import labelled_contacts
from huarache.llm.tagging import Tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += sum(divmod(int(d) * (1 + i % 2), 10))
    return total % 10 == 0


def plain(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                found.append((kind, m.start(), m.end()))
    return found


# Made-up texts; no number or address belongs to anyone.
TEXTS = [
    "a@b.c_d@e.f, x@y@z.example and a@b. c@-.d..e@f.g",
    "1.2.3.4.5.6.7.8 256.1.1.1 0255.01.1.0000001 1.2.3 9.9.9.9.",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111 1111 1111 79927398713 378282246310005",
    "+1 (212) 555-0143, +12 34, ++44 20 7946 0991..., +1 ((((((( +999999999999999999",
    "ünïcode 🙂 ana@example.com\n+34 600 000 000",
    "",
    None,
    "9" * 5000,
]


def test_patterns_match_their_plain_form():
    draw = np.random.default_rng(3)
    noise = ["".join(draw.choice(list("a1.2@-+ ()9"), 60)) for _ in range(2000)]
    for text in [t or "" for t in TEXTS] + noise:
        assert personal_data.pattern_spans(text) == plain(text)


def test_long_runs_take_linear_time():
    for run in ("a" * 3_000_000, "1" * 3_000_000, "+1" + "(" * 3_000_000):
        assert personal_data.pattern_spans(run + " @ 1.1 +1") == []


def test_tagger_on_held_out_examples():
    rows = labelled_contacts()
    tagger = Tagger([row for i, row in enumerate(rows) if i % 5])
    found = {(i, *span) for i in range(0, len(rows), 5) for span in tagger.spans(rows[i][0])}
    true = {(i, *span) for i in range(0, len(rows), 5) for span in rows[i][1]}
    assert len(found & true) > 0.9 * max(len(found), len(true))


def test_search_between_certain_tokens_finds_the_best_path():
    tagger = Tagger(labelled_contacts(200))
    text = "\n".join(text for text, _ in labelled_contacts(300, seed=2))
    pruned = tagger.spans(text)
    tagger._most_gain = np.inf
    assert tagger.spans(text) == pruned


def test_spans_of_documents(spark, documents, monkeypatch):
    rows = [*enumerate(TEXTS), (8, 'My phone number is 555 0143 and token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" works'), (8, "plain words only"), (None, "a@b.c")]
    found = lambda: sorted((str(r.doc_id), [tuple(s) for s in r.spans]) for r in personal_data.with_personal_data(documents(rows)).collect())
    whole = found()
    assert sorted((i, [s[:3] for s in spans if s[3]]) for i, spans in whole) == sorted((str(i), plain(text)) for i, text in rows)
    assert ("8", [("phone", 19, 27, False), ("secret", 41, 81, False)]) in whole
    for _, spans in whole:
        assert all(s[3] or t[2] <= s[1] or s[2] <= t[1] for s in spans for t in spans if t[3])


def test_job_states_counts_and_digests(spark, data_root):
    folder = f"{data_root}/odd"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_personal_data(spark, folder).collect()
    assert len(rows) >= len(texts)
    for row in rows:
        base = plain(texts[row.doc_id])
        as_text = ["%s:%d:%d" % span for span in base]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == kind for s in base) for kind in PLAIN]
        assert row.base_sha256 == hashlib.sha256(",".join(as_text).encode()).hexdigest()
        assert set(as_text) <= set(row.spans.split(","))
