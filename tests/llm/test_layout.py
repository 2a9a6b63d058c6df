"""Shards, web archives, licences and the pipeline."""

from __future__ import annotations

import gzip
import hashlib
import textwrap
from importlib.metadata import distribution
from importlib.resources import files
from math import comb

from pyspark.sql import functions as F

import corpus_pipeline
from freightline.llm import licenses, sharding, warc


def test_counts_follow_the_hypergeometric_law(spark):
    total, marked, draws, n = 30, 12, 10, 5_000
    k = sharding.hypergeometric(F.lit(total), F.lit(marked), F.lit(draws), (F.col("id") + 0.5) / n)
    for value, count in spark.range(n).groupBy(k.alias("k")).count().collect():
        assert abs(count / n - comb(marked, value) * comb(total - marked, draws - value) / comb(total, draws)) < 1 / n


def test_shards_are_whole_and_even(odd_documents):
    placed = sharding.shuffle_into_shards(odd_documents.drop("shard"), 7, seed=1).collect()
    shards = [sorted(r.slot for r in placed if r.shard == s) for s in range(7)]
    assert all(slots == list(range(len(slots))) for slots in shards)
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    assert sorted(str(r.text) for r in placed) == sorted(str(r.text) for r in odd_documents.collect())
    assert sharding.shuffle_into_shards(odd_documents.limit(0), 7).count() == 0


def test_captures_come_back(spark, tmp_path):
    long = "x" * 120
    pages = [(3, "http://a/1", long), (2, "http://a/2\r\nX: y", long), (5, None, "é\r\n\r\nWARC/1.1\r\n"), (6, "u", None), (7, "u", "short"), (8, "u", "short"), (None, "u", long), (2, "again", long)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    rows = warc.captures(warc.read_warc(spark, str(tmp_path / "w"))).collect()
    assert len(rows) == len(pages) and all(r.request and r.metadata for r in rows)
    text = lambda r, name: next(x.partition(": ")[2] for x in r.metadata.payload.decode().split("\r\n") if x.startswith(name + ":"))
    got = sorted((text(r, "page-id"), text(r, "refers-to-page"), r.response.type, r.response.payload_digest) for r in rows)
    refers = lambda i, t: "2" if t == long and i != 2 else ""
    name = lambda i: "" if i is None else str(i)
    assert got == sorted((name(i), refers(i, t), "revisit" if refers(i, t) else "response", hashlib.sha256((t or "").encode()).hexdigest()) for i, _, t in pages)
    full = {text(r, "page-id"): r.response.payload for r in rows if r.response.type == "response"}
    assert full["5"].decode() == pages[2][2] and full["6"] == b""


def test_archives_in_many_gzip_members():
    record = b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert [body for _, body in warc.parse_records(gzip.compress(record) + gzip.compress(record))] == [b"hi", b"hi"]


def test_licences_are_read_and_inherited(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/x.py", "code"),
        ("a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/c/y", None),
        ("a/b/v", "# SPDX-License-Identifier: Apache-2.0\n" + "code " * 50),
        ("a/w", "We speak of a licence here at length, since a licence does strange things to people"),
        ("q.py", ""),
        (None, "Licensed under CC BY-NC 4.0."),
    ]
    files = spark.createDataFrame(rows, "path string, text string")
    found = {r.path: r.licence for r in licenses.scan_licences(files).collect()}
    assert {p: r.effective for p, r in found.items()} == {
        "a/LICENSE": "MIT", "a/b/x.py": "MIT", "a/b/c/COPYING": "GPL-3.0", "a/b/c/y": "GPL-3.0", "a/b/v": "Apache-2.0", "a/w": "MIT", "q.py": None, None: "CC-BY-NC-4.0",
    }
    assert found["a/b/c/y"].inherited_from == "a/b/c" and found["a/b/v"].inherited_from is None
    assert licenses.scan_licences(files.limit(0)).count() == 0


def _commented(text):
    """The text as a comment of short lines."""
    return "\n".join(" * " + line for line in textwrap.wrap(" ".join(text.split()), 50))


def test_full_texts_headers_and_mentions_in_prose(spark):
    texts = {name: (files("freightline.llm") / "licence_texts" / f"{name}.txt").read_text() for name in licenses.FULL_TEXTS}
    prose = "the wagons were loaded before noon and left for the harbour with all papers signed " * 12
    cases = {f"full/{name}": (name, text) for name, text in texts.items()}
    cases |= {f"comment/{name}": (name, f"/*\n * Copyright 2020 A. Writer\n{_commented(text)}\n */\n{prose}") for name, text in texts.items()}
    cases |= {f"header/{name}": (name, f"/*\n{_commented(text)}\n */\n{prose}") for name, text in licenses.HEADERS}
    cases |= {
        "pytest": ("MIT", distribution("pytest").read_text("licenses/LICENSE")),
        "prose": ("MIT", f"{prose} it was released under the MIT License {prose}"),
        "title2": ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991"),
        "title3": ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"),
        "apache": ("Apache-2.0", "Apache License\nVersion 2.0, January 2004"),
        "driver": (None, f"{prose} he was licensed under the law of 1990 to drive, and his license was blue {prose}"),
        "house": (None, "Licensed under the House License, Version 7"),
        "permission": (None, f"{prose} permission to enter is hereby refused {prose}"),
    }
    rows = spark.createDataFrame([(key, text) for key, (_, text) in cases.items()], "id string, text string").withColumn("path", F.lit(None).cast("string"))
    assert {r.id: r.licence.own for r in licenses.scan_licences(rows).collect()} == {key: name for key, (name, _) in cases.items()}


def test_pipeline_keeps_clean_documents(spark, tiny_dir):
    documents = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tiny_dir}/labels.parquet")
    result = corpus_pipeline.run(spark, tiny_dir)
    assert result.columns == [*documents.columns, "piece_ids"]
    kept = result.join(labels, "doc_id").groupBy("quality").count().collect()
    counts = {r.quality: r["count"] for r in kept}
    assert counts.get(0, 0) <= 1 and counts[1] >= 0.7 * labels.where("quality = 1").count()
