"""Web archives written and read back, on made-up pages."""

import gzip
import hashlib

from strata.llm import warc
from strata.llm.warc import read_records, write_archives

SHARED = "<p>é same text</p>" * 80
SCHEMA = "page_id long, url string, html string, digest string, offset int"
PAGES = [(1, "http://a.example/", SHARED), (2, "http://b.example/x y\r\nWARC-Type: evil", SHARED), (9, None, SHARED), (None, "http://none.example/", SHARED),
         (3, "http://c.example/", "short"), (4, "http://d.example/", "short"), (5, "no address", None), (6, "http://e.example/é", ""),
         (7, "http://f.example/", "\r\n\r\nWARC/1.1\r\n\r\n" * 300), (8, "http://g.example/", "long " * 500_000)]


def pages(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)


def test_pages_come_back_as_written(spark, tmp_path):
    index = write_archives(pages(spark, PAGES), str(tmp_path))
    found = {r["record_id"]: r for r in read_records(index, str(tmp_path)).collect()}
    for key, url, html in PAGES:
        payload, row = (html or "").encode(), found[None if key is None else str(key)]
        revisit = html == SHARED and key != 9
        assert (row["url"], row["payload_bytes"], row["payload_digest"]) == (url, len(payload), hashlib.sha1(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", "9") if revisit else ("response", None))
        assert row["payload"] == (None if revisit else payload)
    assert len(found) == len(PAGES)


def test_files_are_plain_web_archives(spark, tmp_path):
    write_archives(pages(spark, PAGES), str(tmp_path))
    text = b"".join(gzip.decompress(f.read_bytes()) for f in tmp_path.glob("*.warc.gz"))
    heads = []
    while text:
        head, _, rest = text.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        size = int(fields[b"Content-Length"])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
        heads.append(fields)
        text = rest[size + 4:]
    assert sorted(h[b"WARC-Type"] for h in heads) == [b"response"] * 7 + [b"revisit"] * 3
    assert {h[b"WARC-Refers-To"] for h in heads if b"WARC-Refers-To" in h} == {b"<urn:page:9>"}


def test_only_chosen_records_are_read(spark, tmp_path):
    index = write_archives(pages(spark, PAGES), str(tmp_path))
    chosen = index.where("record_id in ('3', '8')")
    files = {r["file"] for r in chosen.collect()}
    for other in {f.name for f in tmp_path.glob("*.warc.gz")} - files:
        (tmp_path / other).write_bytes(b"")  # not opened, so no harm
    assert sorted(r["payload_bytes"] for r in read_records(chosen.union(chosen), str(tmp_path)).collect()) == [5, 5, 2_500_000, 2_500_000]


def test_neighbours_are_read_together():
    ranges = warc.joined_ranges([0, 10, 20, 200_000, 0], [10, 10, 5, 10, 4], ["a", "a", "a", "a", "b"])
    assert list(ranges) == [(0, 3), (3, 4), (4, 5)]


def test_no_pages_make_no_records(spark, tmp_path):
    assert read_records(write_archives(pages(spark, []), str(tmp_path)), str(tmp_path)).count() == 0


def test_repeated_rows_of_the_greatest_key_are_all_responses(spark, tmp_path):
    rows = [(9, "u", SHARED), (9, "u", SHARED), (1, "u", SHARED)]
    found = read_records(write_archives(pages(spark, rows), str(tmp_path)), str(tmp_path))
    assert sorted((r["record_id"], r["record_type"]) for r in found.collect()) == [("1", "revisit"), ("9", "response"), ("9", "response")]
