from huarache.llm import url_filter

# Made-up URLs around the default list of places.
URLS = {
    "http://shop.example.net/en/7?x=1": ("shop.example.net", "/en/7", "example.net/en/", "allow"),
    "http://shop.example.net/eng": ("shop.example.net", "/eng", "net/", "block"),
    "HTTPS://WWW.Example.COM/de/#top": ("www.example.com", "/de/", "example.com/de/", "block"),
    "https://example.com/DE/": ("example.com", "/DE/", None, "allow"),
    "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
    "http://a.org/fr/x": ("a.org", "/fr/x", "org/fr/", "allow"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?b=/c": ("a.net", "", None, "allow"),
    "net/": ("", "", None, "allow"),
    "x://ÄB.net//://y.org/fr/": ("Äb.net", "//://y.org/fr/", "net/", "block"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")


def test_longest_listed_place_decides(spark):
    found = url_filter.judged(pages(spark, URLS)).collect()
    assert {r.page_id: tuple(r[1:]) for r in found} == dict(enumerate(URLS.values()))


def test_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "http://a.net/")] * 3 + [(None, "http://b.com/")], "page_id long, url string")
    assert sorted((r.page_id or 0, r.verdict) for r in url_filter.judged(rows).collect()) == [(0, "allow")] + [(1, "block")] * 3
    assert url_filter.judged(rows.limit(0)).count() == 0


def test_long_list_matches_comparing_every_place(spark):
    listed = [(f"h{i}.com/" + "p" * (i % 5), "block" if i % 2 else "allow") for i in range(3000)] + [("h7.com", "block"), (None, "block")]
    urls = [f"http://w.h{i}.com/{'p' * (i % 7)}" for i in range(0, 6000, 7)]
    places = spark.createDataFrame(listed, "place string, verdict string")
    found = {r.page_id: r.rule for r in url_filter.judged(pages(spark, urls), places).collect()}
    for i, url in enumerate(urls):
        host, _, path = url[7:].partition("/")
        fits = [p for p, _ in listed if p and (host == p.partition("/")[0] or host.endswith("." + p.partition("/")[0])) and f"/{path}".startswith(p[len(p.partition("/")[0]) :])]
        assert found[i] == max(fits, key=len, default=None)


def test_few_unlisted_forms_pass_the_filter(spark):
    places = spark.createDataFrame([(f"site{i}.com/", "block") for i in range(5000)], "place string, verdict string")
    urls = spark.range(5000).selectExpr("string(id) page_id", "concat('other', id, '.org') host", "'/' path")
    possible = url_filter._possible(urls, places).selectExpr("sum(size(possible))").first()[0]
    assert possible < 300


def test_a_host_of_a_million_characters_is_cut_to_what_is_listed():
    host = "a." * 500_000 + "example.com"
    assert list(url_filter.canonical_forms(host, "/de/x", [1, 4], 2)) == ["example.com/", "example.com/de/", "com/", "com/de/"]
