"""Ids beyond 53 bits survive next to rows without one."""

from huarache.llm import byte_bpe, language_model, near_duplicates, piece_count, url_filter, web_archive

LARGE = 2**62 + 1


def test_documents(documents, spark):
    docs = documents([(None, "a b c"), (LARGE, "a b c"), (LARGE + 1, "d e f g h")]).coalesce(1)
    targets = spark.createDataFrame([(LARGE,)], "doc_id long")
    for found in (
        near_duplicates.near_duplicate_components(docs),
        byte_bpe.round_trips(docs),
        piece_count.token_counts(docs),
        language_model.scored(docs, targets),
    ):
        assert {r.doc_id for r in found.collect()} == {None, LARGE, LARGE + 1}


def test_pages(spark):
    pages = spark.createDataFrame([(i, "http://a.net/", "x" * 200) for i in (None, LARGE, LARGE + 1)], "page_id long, url string, html string").coalesce(1)
    assert {r.page_id for r in url_filter.judged(pages).collect()} == {None, LARGE, LARGE + 1}
    found = {r.page_id: r.refers_to for r in web_archive.round_trips(pages).collect()}
    assert found == {None: None, LARGE: None, LARGE + 1: LARGE}
