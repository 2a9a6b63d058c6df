"""Quality rules, near duplicates and benchmark passages against plain versions of the same definitions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from freightline.llm import decontamination, quality_rules, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def measured(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measurements(odd_documents, odd_rows):
    ledger = quality_rules.quality_ledger(odd_documents)
    assert ledger.columns == [*odd_documents.columns, "ledger"]
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = [(str(r.doc_id), *(r.ledger[n] for n in names)) for r in ledger.collect()]
    assert sorted(found) == sorted((str(i), *measured(t)) for i, t in odd_rows)


def test_policies_and_ablations_agree(odd_documents):
    ledger = quality_rules.quality_ledger(odd_documents)
    rows = [r.ledger.failed for r in ledger.collect()]
    mask = quality_rules.policy_mask(quality_rules.POLICIES["v1"])
    assert ledger.where(quality_rules.passes(F.col("ledger.failed"), "v1")).count() == sum(x & mask == 0 for x in rows)
    for r in quality_rules.ablations(ledger, "v1").collect():
        bit = quality_rules.policy_mask([r.rule])
        assert (r.n_failed, r.n_only_this, r.n_documents) == (sum(x & bit > 0 for x in rows), sum(x & mask == bit for x in rows), len(rows))
    assert quality_rules.ablations(ledger.limit(0), "v1").count() == 0


def plain_fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, odd_rows):
    rows = odd_rows[:-1] + [(300 + k, " ".join(["same"] * 40 + [f"end{k}"] * (k % 3))) for k in range(30)]
    prints = np.array([plain_fingerprint(t) for _, t in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    group = np.arange(len(rows))
    while (lower_ := np.array([group[n].min() for n in near])).tolist() != group.tolist():
        group = lower_
    ids = [i for i, _ in rows]
    smallest = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = simhash.near_duplicate_groups(documents)
    got = sorted((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in found.collect())
    assert got == sorted((str(i), int(p), str(smallest[g])) for i, p, g in zip(ids, prints, group))
    kept = simhash.one_per_group(documents, found)
    assert kept.columns == documents.columns and kept.count() == len(set(group.tolist()))


def test_one_long_text_has_the_same_fingerprint_in_blocks(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(5_000))
    assert simhash.fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)
    monkeypatch.setattr("freightline.llm.words.word_blocks.__defaults__", (100,))
    assert simhash.fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


def test_a_chain_of_links_is_one_group():
    chain = [(1 << 4 * k) - 1 for k in range(16)]
    left = np.array(chain, np.int64)
    a, b = simhash.tile_links(left, left, 4)
    assert len(set(a.tolist())) == 15 and set(b.tolist()) == {0}


def leaked(rows, items):
    letters = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = letters.findall(lower(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(item)
    for i, text in rows:
        words, hit, found = letters.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if items_ := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= items_
        yield str(i), len(words), len(hit), sorted(str(x) for x in found if x is not None)


def test_every_shared_passage_is_found(spark, odd_documents, odd_rows):
    long_words = odd_rows[-1][1].split()
    items = [(k, " ".join(long_words[a : a + n])) for k, (a, n) in enumerate([(5, 10), (900, 25), (2000, 11), (7, 9), (40, 1), (60, 4)])]
    items += [(50, odd_rows[70][1]), (50, "One"), (None, "and more"), (51, None), (52, " -- "), (53, "nowhere to be found in any of these texts at all")]
    found = decontamination.leaked_passages(odd_documents, spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in found.collect())
    assert got == sorted(leaked(odd_rows, items))
    clean = decontamination.without_leaks(odd_documents, found)
    assert clean.columns == odd_documents.columns and clean.count() == sum(r[2] == 0 for r in got)


def test_clean_documents_keep_columns_of_any_name(spark):
    shared = "one two three four five six seven eight nine ten"
    documents = spark.createDataFrame([(1, f"so {shared} it is", 7), (2, "nothing shared", 8), (3, None, None)], "doc_id long, text string, leaked int")
    found = decontamination.leaked_passages(documents, spark.createDataFrame([(1, shared)], "item_id long, text string"))
    clean = decontamination.without_leaks(documents, found)
    assert sorted(tuple(r) for r in clean.collect()) == [(2, "nothing shared", 8), (3, None, None)]
