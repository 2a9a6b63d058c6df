"""Pieces, personal data and text scores."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from freightline.llm import pieces, pii, suffix_tree
from freightline.llm.char_tagger import CharTagger, codes


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_path):
    return pieces.PieceModel(model_path)


def test_pieces_equal_those_of_the_library(spark, odd_documents, odd_rows, model, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    encode, count, decode = pieces.encoder(spark, model), pieces.piece_counter(spark, model), pieces.decoder(spark, model)
    rows = odd_documents.select("doc_id", "text", encode("text").alias("ids"), count("text").alias("n")).collect()
    assert sorted((str(r.doc_id), r.ids) for r in rows) == sorted((str(i), library.encode(t or "")) for i, t in odd_rows)
    assert all(r.n == len(r.ids) for r in rows)
    back = odd_documents.select("text", encode("text").alias("ids")).select("text", decode("ids").alias("back")).collect()
    assert all(r.back == (r.text or "") for r in back)


def test_pieces_of_random_characters(model, model_path):
    library, draw = sentencepiece.SentencePieceProcessor(model_file=model_path), random.Random(5)
    texts = ["".join(draw.choice("ab the ing  \n\té😀①▁0123ion   <>") for _ in range(draw.randint(0, 70))) for _ in range(2_000)]
    own = [[i for w in model.split(t) for i in model.encode_word(w)] for t in texts]
    assert own == library.encode(texts)
    words = {w for t in texts for w in model.split(t)}
    assert dict(pieces.word_counts(model, words)) == {w: len(model.encode_word(w)) for w in words}


def plain_spans(text):
    found = [(m.start(), m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for kind, pattern in (("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        found += [(m.start(), m.end(), kind) for m in re.finditer(pattern, text) if pii.plausible(kind, m[0])]
    return pii.in_order(found)


def test_patterns_take_linear_time_and_find_the_same():
    draw = random.Random(1)
    texts = ["".join(draw.choice("a.@-_%+1 25(09)4é\n") for _ in range(draw.randint(0, 50))) for _ in range(5_000)]
    assert [pii.pattern_spans(t) for t in texts] == [plain_spans(t) for t in texts]
    for long in ("a" * 1_000_000, "1" * 1_000_000, "a@" * 300_000, "1." * 300_000):
        pii.pattern_spans(long)


def test_number_checks():
    assert pii.plausible("card", "4539 1488 0343 6467") and not pii.plausible("card", "4539 1488 0343 6468")
    assert pii.plausible("ip", "10.0.0.255") and not pii.plausible("ip", "10.0.0.256")


def personal_texts(draw, n):
    """Made-up personal data between made-up words."""
    for _ in range(n):
        words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(14)]
        number = lambda k: "".join(draw.choice("0123456789") for _ in range(k))
        words[draw.randint(3, 5)] = draw.choice([f"{words[0]}{number(2)}@{words[1]}.example.com", f"+1 ({number(3)}) 555-{number(4)}", f"{draw.randint(1, 255)}.{draw.randint(0, 255)}.7.9"])
        words[10] = number(draw.randint(1, 5))
        yield " ".join(words)


def test_the_tagger_learns_and_tags_unseen_texts():
    draw = random.Random(2)
    rows = [w for t in personal_texts(draw, 500) for w in pii.labelled_windows(t)]
    texts, tags = np.stack([codes(r[0]) for r in rows]), np.stack([np.frombuffer(r[1], np.uint8) for r in rows]).astype(int)
    tagger, cut = CharTagger(1 + 2 * len(pii.KINDS)), len(rows) * 4 // 5
    tagger.fit(texts[:cut], tags[:cut], epochs=10)
    scores = tagger.scores(texts[cut:].T)
    found = np.stack([tagger.best(scores[:, i]) for i in range(len(rows) - cut)])
    assert (found == tags[cut:]).mean() > 0.95
    text = "please call 1 (017) 555-7713 in the morning"
    assert pii.redacted(text, tagger) == "please call <phone> in the morning"
    assert pii.redacted("nothing here", tagger) == "nothing here" and pii.redacted(None, tagger) is None


def test_encoding_is_checked_by_decoding(spark, odd_documents):
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    checked = pieces.checked_encoder(spark, model)("text").alias("found")
    rows = odd_documents.select("text", checked, pieces.encoder(spark, model)("text").alias("ids")).collect()
    assert all(r.found.restored and r.found.piece_ids == r.ids for r in rows)
    assert odd_documents.limit(0).select(checked).count() == 0


def test_recent_results_survive_one_clearing(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 4)

    class Doubled(pieces._Recent):
        worked = 0

        def work_out(self, key):
            self.worked += 1
            return 2 * key

    known = Doubled(None)
    assert [known[i] for i in (1, 2, 3, 1, 4, 1)] == [2, 4, 6, 2, 8, 2]
    assert known.worked == 4 and len(known) + len(known.older) <= 4


def test_a_span_may_lie_at_every_place_of_a_window():
    for before in range(2 * pii.WINDOW):
        text = "7" + "." * before + "+49 30 1234567 and 4539 1488 0343 6467"  # made-up numbers
        for part, tags, _ in pii.labelled_windows(text):
            assert len(part) == len(tags) == pii.WINDOW and max(tags) <= 2 * len(pii.KINDS)


def test_the_tagger_finds_data_written_in_other_ways():
    """Held-out texts with rewritten data: recall is high, and texts without such data stay as they are."""
    draw = random.Random(4)
    texts = list(personal_texts(draw, 700))
    rows = [w for t in texts[:500] for w in pii.labelled_windows(t)]
    tagger = CharTagger(1 + 2 * len(pii.KINDS))
    tagger.fit(np.stack([codes(r[0]) for r in rows]), np.stack([np.frombuffer(r[1], np.uint8) for r in rows]).astype(int), epochs=6)
    hits = tries = wrong = 0
    for text in texts[500:]:
        known, more = pii.spans_of(text, tagger)
        wrong += len(more)
        (a, b, kind), *_ = known
        for way in pii._REWRITTEN[kind]:
            value = way(text[a:b])
            known, more = pii.spans_of(text[:a] + value + text[b:], tagger)
            hits, tries = hits + ((a, a + len(value), kind) in known + more), tries + 1
    assert hits / tries >= 0.85 and wrong <= 2


def test_spans_in_a_table(spark, odd_documents):
    assert pii.train_tagger(odd_documents.limit(0)) is None
    rows = odd_documents.withColumn("text", F.concat("text", F.lit(" x@y.zz 1.2.3.4")))
    found = rows.select("text", pii.span_finder(spark, None)("text").alias("s")).collect()
    assert all([x.kind for x in r.s] == ([] if r.text is None else ["email", "ip"]) for r in found)


@pytest.mark.parametrize("hot", [100_000, 5])
def test_baseline_scores_and_held_out_texts(spark, odd_documents, odd_rows, monkeypatch, hot):
    monkeypatch.setattr(suffix_tree, "HOT", hot)
    monkeypatch.setattr(suffix_tree, "HOT_GRAMS", hot)
    monkeypatch.setattr(suffix_tree, "PART", 40 * hot)
    tokens = lambda t: (t or "").encode().lower().split() + [b"\n"]
    apart = lambda i: i is not None and i % 3 == 0
    counts = Counter(w for i, t in odd_rows if not apart(i) for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    base = lambda t: sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens(t))
    rows = suffix_tree.score_texts(odd_documents, F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False))).collect()
    got = sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in rows)
    want = sorted((str(i), apart(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total, round(base(t), 5)) for i, t in odd_rows)
    assert [g[:5] for g in got] == [w[:5] for w in want] and np.allclose([g[5] for g in got], [w[5] for w in want])
    assert all(r.score < 0 and math.isfinite(r.score) for r in rows)


def test_longer_unknown_words_are_less_likely(spark):
    texts = spark.createDataFrame([(i, "some plain words to learn from") for i in range(20)] + [(100, "q" * 400), (101, "q" * 4000)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in suffix_tree.score_texts(texts, F.col("doc_id") >= 100).collect()}
    assert scores[101] < 5 * scores[100] < -1000


def test_each_context_is_a_distribution():
    runs, _ = suffix_tree.byte_runs([b"ba", b"bab", b"cab", suffix_tree.END])
    sizes = np.repeat(np.arange(suffix_tree.DEPTH + 1), len(runs))
    short = np.concatenate([runs & (1 << 8 * k + 8) - 1 for k in range(suffix_tree.DEPTH + 1)])
    pairs, n = np.unique(np.stack([sizes, short]), axis=1, return_counts=True)
    tree = suffix_tree.SuffixTree(pairs[0], pairs[1], n)
    for before in (b"     ", b"\0\0\0 b", b"zzzzz"):
        context = int.from_bytes(before, "big") << 8
        # bytes that were seen after a context are scored by it, the others by its shorter forms
        assert (10 ** tree.score(context + np.arange(256))).sum() <= 1 + 256 * suffix_tree.SMOOTHING
        assert tree.score(np.array([context + ord("a")]))[0] < 0
