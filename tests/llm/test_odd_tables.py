"""Null ids, repeated ids, very long rows and empty tables.  All rows are made up for the tests."""

from stockbook.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from stockbook.llm.preferences import format_preferences
from stockbook.llm.token_files import token_files_read_back
from stockbook.llm.url_filters import filter_urls
from stockbook.llm.warc import archives_read_back


def test_token_files_with_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(5, "one two"), (None, "x"), (5, "one"), (None, None), (-3, ""), (5, "one two")], "doc_id long, text string")
    rows = sorted(token_files_read_back(docs).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, -3, 5, 5, 5]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(6)]
    assert len({r.ids_crc32 for r in rows[3:]}) == 2 and rows[2].n_tokens == 1


def test_archives_with_null_and_repeated_ids_and_a_very_long_page(spark):
    text = "<p>" + "shared " * 400_000
    pages = [(7, "http://a/", text), (7, "http://a/", text), (None, "http://b/", text), (8, "http://c/", text), (9, None, None), (9, "http://d/", "")]
    rows = archives_read_back(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(rows) == 6 and sum(r.payload_bytes == len(text) for r in rows) == 4
    kinds = {(r.page_id, r.record_type, r.refers_to) for r in rows}
    assert kinds == {(7, "response", None), (None, "response", None), (8, "revisit", 7), (9, "response", None)}


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert near_duplicate_classes(docs).count() == 0 and without_near_duplicates(docs).count() == 0
    assert format_preferences(spark.createDataFrame([], "pair_id long, side string, turn long, role string, text string")).count() == 0
    entries = spark.createDataFrame([("l", "bad.example", "2024-01-10", True)], "list_name string, value string, noted_at string, listed boolean")
    captures = spark.createDataFrame([], "page_id long, url string, fetched_at string")
    assert filter_urls(captures, entries).count() == 0
