import base64
import hashlib

import pytest

from regnet.llm import queries
from regnet.llm import web_archives as wa


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def round_trip(spark, table, folder, **options):
    wa.archive_pages(table, f"{folder}/a")
    wa.deduplicate_archives(spark, f"{folder}/a", f"{folder}/b", **options)
    return wa.read_archives(spark, f"{folder}/b").collect()


def test_payloads_come_back_once(spark, scratch):
    page = "<p>é😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>\r\n\r\n"
    rows = [(1, "http://a/", page), (2, None, page), (3, "http://b/ c\r\nd", "x"), (9, "http://c/", page), (4, "u", None),
            (5, "u", ""), (6, "u", "long " * 200_000), (7, "u", " ")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as payload")
    found = {r.capture_id: r for r in round_trip(spark, table, scratch)}
    assert {i: (r.type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 9), 2: ("revisit", 9), 3: ("response", None), 9: ("response", None), 4: ("revisit", 5),
        5: ("response", None), 6: ("response", None), 7: ("response", None)}
    for page_id, _, html in rows:
        row = found[page_id]
        assert row.payload_digest == digest(html) and row.payload_bytes == len((html or "").encode())
        assert row.payload == (None if row.type == "revisit" else html or "")


def test_small_payloads_and_repeated_rows(spark, scratch):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (3, "u", "abcd"), (4, "u", "abcd"), (4, "u", "abcd")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = round_trip(spark, table, scratch, min_bytes=3)
    assert sorted((r.capture_id, r.type, r.refers_to or 0) for r in found) == [
        (1, "response", 0), (2, "response", 0), (3, "revisit", 4), (3, "revisit", 4), (4, "response", 0), (4, "revisit", 4)]


def test_revisits_in_the_source_are_pointed_at_the_kept_response(spark, scratch):
    table = spark.createDataFrame([(1, "u", "x"), (2, "u", "x"), (3, "u", "y")], "page_id long, url string, html string")
    round_trip(spark, table.where("page_id < 3"), scratch)
    wa.archive_pages(spark.createDataFrame([(7, "u", "x")], table.schema), f"{scratch}/c")
    both = wa.read_archives(spark, f"{scratch}/b").unionByName(wa.read_archives(spark, f"{scratch}/c"))
    wa.write_archives(both, f"{scratch}/d")
    wa.deduplicate_archives(spark, f"{scratch}/d", f"{scratch}/e")
    found = wa.read_archives(spark, f"{scratch}/e").collect()
    assert sorted((r.capture_id, r.type, r.refers_to or 0) for r in found) == [
        (1, "revisit", 7), (2, "revisit", 7), (7, "response", 0)]


def test_changed_payloads_are_an_error(spark, scratch):
    table = spark.createDataFrame([(1, "u", "abc")], "page_id long, url string, html string")
    wa.archive_pages(table, f"{scratch}/a")
    damaged = wa.read_archives(spark, f"{scratch}/a").withColumn("payload", queries.F.lit("abd"))
    wa.write_archives(damaged, f"{scratch}/b")
    with pytest.raises(Exception, match="differs from its headers"):
        wa.read_archives(spark, f"{scratch}/b", payloads=False).collect()


def test_pages_table_and_empty_table(spark, sf001, scratch):
    pages = {r.page_id: r.html for r in queries.table(spark, sf001, "pages").collect()}
    rows = queries.deduplicated_archive_records(spark, sf001).collect()
    assert {r.page_id: r.payload_digest for r in rows} == {i: digest(html) for i, html in pages.items()}
    assert round_trip(spark, queries.table(spark, sf001, "pages").limit(0), scratch) == []
