from __future__ import annotations

import gzip
import os
import random

from pyspark.sql import functions as F

from carespark.llm.licences import licence_notices
from carespark.llm.vector_search import nearest, scaled_vectors
from carespark.llm.web_archives import page_records, read_archives, write_archives
from tests.llm.conftest import prose


def test_nearest_vectors_equal_brute_force(spark):
    pick = random.Random(1)
    rows = [(i, [pick.uniform(-1, 1) for _ in range(7)]) for i in range(60)] + [(i, [0.5] * 7) for i in range(60, 70)]
    odd = [(70, None), (71, [None] * 7), (72, [float("nan")] * 7), (73, [float("inf")] * 7), (74, [1.0]), (None, [0.5] * 7), (75, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("size", F.lit("x"))
    vectors = scaled_vectors(table)
    whole = {r.vec_id: r.vector for r in vectors.collect()}
    assert set(whole) == {*range(70), 74}
    expected = set()
    for q in (0, 10, 60):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i not in (q, 74))
        expected |= {(q, rank, i, int(-score)) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in nearest(vectors, F.col("vec_id").isin(0, 10, 60, 74)).collect()} == expected


def test_archives_give_pages_back(spark, scratch_dir):
    """Made-up pages, one of which looks like an archive itself; two rows share a page_id and one has none."""
    tricky = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"
    rows = [(1, "http://a/ b", "é" * 50_000), (2, None, None), (3, "x", tricky), (4, "y", ""), (5, "z", "\r\n\r\n"), (6, "w", tricky), (None, "v", "q"), (1, "u", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    write_archives(pages, f"{scratch_dir}/archives")
    found = {r.record_id: (r.record_type, r.refers_to, r.payload) for r in read_archives(spark, f"{scratch_dir}/archives").collect()}
    page = "<urn:page:{}:{}>".format
    assert found == {
        page(1, 0): ("response", None, ("é" * 50_000).encode()),
        page(2, 1): ("revisit", page(4, 3), None),
        page(3, 2): ("revisit", page(6, 5), None),
        page(4, 3): ("response", None, b""),
        page(5, 4): ("response", None, b"\r\n\r\n"),
        page(6, 5): ("response", None, tricky.encode()),
        page("", 6): ("response", None, b"q"),
        page(1, 7): ("response", None, b"other"),
    }
    write_archives(pages.limit(0), f"{scratch_dir}/none")
    assert read_archives(spark, f"{scratch_dir}/none").collect() == []


def test_records_have_the_fields_that_the_format_requires():
    always = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Target-URI", "Content-Length"}
    date = "2024-01-01T00:00:00Z"
    records = page_records("<urn:page:1:0>", None, b"x" * 100_000, None, date) + page_records("<urn:page:2:1>", "http://a", b"x", "<urn:page:1:0>", date)
    kinds = {}
    for record in records:
        head, _, block = record.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and fields.keys() >= always and int(fields["Content-Length"]) == len(block)
        kinds.setdefault(fields["WARC-Type"], fields)
    assert kinds["response"]["Content-Type"].startswith("application/http")
    assert kinds["continuation"].keys() >= {"WARC-Segment-Origin-ID", "WARC-Segment-Number"}
    assert kinds["revisit"].keys() >= {"WARC-Profile", "WARC-Refers-To", "WARC-Payload-Digest"}


def test_archives_of_version_1_0_are_read(spark, scratch_dir):
    """A made-up archive of two records, the first of which is no page."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\nhello"
    records = [(b"warcinfo", b"<urn:a>", b"software: none\r\n"), (b"response", b"<urn:b>", block)]
    head = b"WARC/1.0\r\nWARC-Type: %b\r\nWARC-Record-ID: %b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    os.makedirs(f"{scratch_dir}/old")
    with gzip.open(f"{scratch_dir}/old/a.warc.gz", "wb") as file:
        file.write(b"".join(head % (kind, name, len(body), body) for kind, name, body in records))
    found = {r.record_id: (r.record_type, r.payload) for r in read_archives(spark, f"{scratch_dir}/old").collect()}
    assert found["<urn:b>"] == ("response", b"hello")


def test_licences(documents):
    mit = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without any restriction"
    rows = [(1, f"{prose(1)}\nReleased under the MIT License.\n{prose(2)}"), (2, mit), (3, "the MIT License"), (4, None), (5, ""), (6, prose(3)), (7, "Licensed under CC BY-NC 4.0."), (7, "Licensed under CC BY-NC 4.0.")]
    assert {(r.doc_id, r.licence) for r in licence_notices(documents(rows)).collect()} == {(1, "MIT"), (2, "MIT"), (7, "CC-BY-NC-4.0")}
    assert licence_notices(documents(rows).limit(0)).collect() == []
