"""Pages through WARC files and back, markers inside pages and files read in parts included.

All pages here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import pytest

from shelfsort.llm.archives import MARKER, read_archives, write_archives
from shelfsort.llm.queries import archived_pages
from shelfsort.session import new_run_folder

# A page that quotes whole records, so every marker in it looks like a real one.
QUOTED = f"{MARKER}WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nab\r\nc\r\n\r\n"
PAGES = [
    (1, "http://a.example/", "<p>one</p>", "x"), (2, None, "<p>one</p>", "x"), (3, "http://b.example/\r\nWARC-Type: x", "", "x"),
    (4, "u", None, "x"), (5, "u", QUOTED, "x"), (6, "u", QUOTED * 40 + "end", "x"), (7, "u", "ünï 漢字\r\n\r\n" * 3000, "x"),
    (8, "u", MARKER, "x"), (9, "u", f"{MARKER}Content-Length: 999999\r\n\r\n", "x"), (10, "u", QUOTED, "x"), (None, "u", "no key", "x"),
    (11, "u", f"{MARKER}Content-Length: 900\r\n\r\n{QUOTED}" * 9, "x"), (12, "u", "<p>one</p>", "x"), (12, "u", "last", "x"),
]
SCHEMA = "page_id long, url string, html string, record_type string"  # with a column that the reader also names


def expected(pages, least: int = 0) -> list[tuple]:
    first: dict[bytes, int] = {}
    for key, _, html, _ in pages:
        data = (html or "").encode()
        if key is not None and len(data) >= least:
            first[data] = min(first.get(data, key), key)
    rows = []
    for key, _, html, _ in pages:
        data = (html or "").encode()
        target = first.get(data)
        target = None if key is None or target == key else target
        rows.append((None if key is None else str(key), len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if target is None else "revisit", None if target is None else str(target)))
    return sorted(rows, key=str)


def found(records) -> list[tuple]:
    rows = records.select("record_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    return sorted((tuple(row) for row in rows), key=str)


@pytest.mark.parametrize("block", ["128m", "3000b"])
def test_pages_come_back_from_archives(spark, block):
    """Also where tasks start inside records and inside the markers that pages quote."""
    folder = f"{new_run_folder(spark, 'test')}/archives"
    write_archives(spark.createDataFrame(PAGES, SCHEMA).coalesce(2), folder, least=4)
    settings = {"spark.sql.files.maxPartitionBytes": block, "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        records = read_archives(spark, folder)
        assert found(records) == expected(PAGES, 4)
        assert not records.where("intact = false").count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_damaged_archives_give_the_records_before_the_damage(spark):
    folder = new_run_folder(spark, "test")

    def archive(page: tuple) -> str:
        path = f"{folder}/page-{page[0]}"
        write_archives(spark.createDataFrame([page], SCHEMA).coalesce(1), path)
        return "".join(row[0] for row in spark.read.text(path, wholetext=True).collect())

    def read(name: str, text: str) -> list[str]:
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", "\n").text(f"{folder}/{name}")
        return sorted(row.record_id for row in read_archives(spark, f"{folder}/{name}").collect())

    first, second, last = map(archive, (PAGES[0], PAGES[1], PAGES[6]))
    assert read("cut", (first + second + last)[:-3000]) == ["1", "2"]
    assert read("gap", first + "junk" + second) == ["1"]
    assert read("junk", "junk" + first) == []
    write_archives(spark.createDataFrame([], SCHEMA), f"{folder}/empty")
    assert read_archives(spark, f"{folder}/empty").count() == 0


def test_archived_pages_over_a_table(spark):
    folder = new_run_folder(spark, "test")
    rows = [row for row in PAGES if row[0] not in (None, 12)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/pages.parquet")
    result = archived_pages(spark, folder)
    got = sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, None if r.refers_to is None else str(r.refers_to))
                 for r in result.collect())
    assert got == sorted(expected(rows))
