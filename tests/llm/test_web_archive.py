import hashlib
from collections import Counter

import pyarrow.fs as fs
from pyspark.sql import functions as F

from huarache.llm import web_archive

# Made-up pages; the payloads hold what could be mistaken for record limits.
LONG = "<p>ñ</p>\r\n\r\nWARC/1.1\r\n" * 20
ROWS = [
    (7, "http://b.example.com/x", LONG),
    (3, "http://a.example.com/x", LONG),
    (9, "http://a.example.com/x?q=\r\nWARC-Type: revisit", LONG),
    (9, "http://a.example.com/x?q=\r\nWARC-Type: revisit", LONG),
    (4, None, None),
    (5, "", ""),
    (6, "no scheme é", "short"),
    (8, "http://a.example.com/y", "short"),
    (None, "http://a.example.com/z", LONG),
]


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def expected(rows):
    found = Counter()
    for page_id, _, html in rows:
        body = (html or "").encode()
        first = min(p for p, _, h in rows if h == html and p is not None)
        revisit = page_id is not None and len(body) >= 100 and page_id != first
        found[page_id, len(body), hashlib.sha256(body).hexdigest(), "revisit" if revisit else "response", first if revisit else None] += 1
    return found


def test_every_page_is_read_back(spark):
    assert Counter(map(tuple, web_archive.round_trips(pages(spark, ROWS)).collect())) == expected(ROWS)
    assert web_archive.round_trips(pages(spark, [])).count() == 0


def test_many_pages_over_several_blocks_and_archives(spark):
    rows = [(i, f"http://h{i % 90}.example.org/{i}", f"page {i % 700} " * (i % 30)) for i in range(5000)]
    assert Counter(map(tuple, web_archive.round_trips(pages(spark, rows).repartition(3)).collect())) == expected_quickly(rows)


def expected_quickly(rows):
    first = {}
    for page_id, _, html in rows:
        first[html] = min(first.get(html, page_id), page_id)
    found = Counter()
    for page_id, _, html in rows:
        revisit = len(html) >= 100 and first[html] != page_id
        found[page_id, len(html), hashlib.sha256(html.encode()).hexdigest(), "revisit" if revisit else "response", first[html] if revisit else None] += 1
    return found


def test_single_captures_are_found_by_key(spark):
    source = pages(spark, ROWS)
    index = web_archive.archived(source)
    wanted = source.where("page_id in (6, 7)").select(web_archive.capture_key().alias("key"))
    unknown = spark.createDataFrame([("",), ("com,example,a http://a.example.com/nothing 1",), ("\U0001f45f",)], "key string")
    assert sorted(r.page_id for r in index.fetch(wanted.union(unknown)).collect()) == [6, 7]
    assert index.fetch(unknown).count() == 0


def test_archives_are_plain_gzip_members(spark):
    index = web_archive.archived(pages(spark, ROWS[:1]).withColumn("key", F.lit("clashing name")))
    store, folder = fs.FileSystem.from_uri(index.root)
    (file,) = store.get_file_info(fs.FileSelector(f"{folder}/archives"))
    text = store.open_input_stream(file.path, compression="gzip").read().decode()
    assert text.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith(LONG + "\r\n\r\n")


def test_folders_by_their_spark_names(tmp_path):
    store, folder = web_archive._file_system("s3a://bucket/archives?region=us-east-1")
    assert (store.type_name, folder) == ("s3", "bucket/archives")
    assert web_archive._file_system(str(tmp_path))[1] == str(tmp_path)
