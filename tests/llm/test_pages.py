"""URL rules and web archives on small made-up pages."""

import base64
import hashlib

import pytest

from geoledger.llm import urls, warc

RULES = [
    urls.Rule("net", "/", "block"),
    urls.Rule("example.net", "/en/", "allow"),
    urls.Rule("example.com", "/de/", "block"),
]


def test_rules_by_hand(spark):
    wanted = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        "http://net": ("net", "", None, "allow"),
        "http://NET/": ("net", "/", "net/", "block"),
        "http://a.net?x/": ("a.net", "", None, "allow"),
        "http://a.example.net/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://a.example.net/EN/x": ("a.example.net", "/EN/x", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://example.com/de/#top": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "kept", 1) for url in [*wanted, "http://NET/"]], "url string, note string, host int")
    rows = urls.judge_urls(pages, RULES).collect()
    assert len(rows) == len(wanted) + 1
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == wanted[row.url] and row.note == "kept"


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([("http://net/",)], "url string")
    assert urls.judge_urls(pages, []).first().verdict == "allow"
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0


def test_cascade_is_exact_for_its_universe(spark, monkeypatch):
    monkeypatch.setattr(urls, "BITS_PER_KEY", 2)  # many false positives, so many levels
    keys = spark.range(3000).selectExpr("concat('k', id) as key", "id % 7 = 0 as listed")
    levels = urls.build_cascade(keys.where("listed"), keys)
    assert len(levels) > 2
    assert keys.where(urls.is_listed(keys["key"], levels) != keys["listed"]).count() == 0


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_archives_round_trip(spark, scratch):
    large = "é" * 500_000  # several chunks
    pages = [(5, "u", "same"), (2, "u\r\nX: y", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (6, "u", large), (None, "u", "same")]
    table = spark.createDataFrame([(*page, "x") for page in pages], "page_id long, url string, html string, digest string")
    chunks = warc.read_archives(spark, warc.write_archives(warc.payload_chunks(table), scratch))
    rows = [tuple(row) for row in chunks.where("is_last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()]
    same, none = (4, digest(b"same")), (0, digest(b""))
    wanted = [
        (5, *same, "revisit", 2), (2, *same, "response", None), (2, *same, "response", None), (None, *same, "revisit", 2),
        (3, *none, "response", None), (4, *none, "revisit", 3), (6, 1_000_000, digest(large.encode()), "response", None),
    ]
    assert sorted(rows, key=str) == sorted(wanted, key=str)
    parts = chunks.where("page_id = 6").orderBy("chunk").collect()
    assert len(parts) == 4 and b"".join(bytes(part.data) for part in parts) == large.encode()
    assert [part.payload_digest for part in parts[:1]] == [digest(large.encode()[: warc.CHUNK_BYTES])]


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_copies_are_found_however_many(spark, monkeypatch, most):
    monkeypatch.setattr(warc, "broadcast_if_bounded", lambda copies, rows: copies.hint("broadcast") if rows <= most else copies.hint("merge"))
    rows = [(i, "u", None if i % 3 else f"page {i % 5}") for i in range(200)] + [(None, "u", ""), (None, "u", "alone")]
    first = {}
    for page_id, _, html in rows:
        first.setdefault(html or "", page_id)
    wanted = [(page_id, None if first[html or ""] == page_id else first[html or ""]) for page_id, _, html in rows]
    found = warc.payload_chunks(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted(map(str, wanted)) == sorted(str((row.page_id, row.refers_to)) for row in found.collect())


def test_archives_of_nothing(spark, scratch):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(spark, warc.write_archives(warc.payload_chunks(table), scratch)).count() == 0


def test_small_payloads_need_not_be_shared(spark, scratch):
    table = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    chunks = warc.read_archives(spark, warc.write_archives(warc.payload_chunks(table, smallest_revisit=3), scratch))
    assert {row.record_type for row in chunks.collect()} == {"response"}


def test_archive_with_a_wrong_digest_is_refused(spark, scratch):
    table = spark.createDataFrame([(1, "u", "ab")], "page_id long, url string, html string")
    chunks = warc.payload_chunks(table).selectExpr("page_id", "url", "refers_to", "size", "sha1('x') as digest", "chunk", "data")
    with pytest.raises(Exception, match="differs from its digest"):
        warc.write_archives(chunks, scratch)
