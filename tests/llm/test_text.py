"""Filters and models of text, on small made-up rows; the insults are made up for the test."""

import random
from collections import Counter
from math import log10

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from termweave.llm import byte_bpe, decontamination, language_id, language_model, toxicity, url_rules

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")]


def test_urls(spark):
    cases = {
        "http://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "x://notexample.org#/es/": ("notexample.org", "", None, "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in cases] * 2, "url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = [tuple(r[c] for c in ("url", "host", "path", "rule", "verdict")) for r in url_rules.judge_urls(pages, rules).collect()]
    assert Counter(found) == Counter({(u, *v): 2 for u, v in cases.items()})
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_benchmark_overlaps(spark):
    item = [f"t{i}" for i in range(30)]
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    texts = {1: " ".join(["a", *item, "b"]), 2: " ".join(changed).upper(), 3: " ".join(item[::-1]), 4: " ".join(item[:6]), 5: None, 6: ""}
    docs = spark.createDataFrame([(i, t, 0, 0, "x") for i, t in texts.items()], "doc_id long, text string, _id int, text_hash long, words string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "t1 t2")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {3, 4, 5, 6}


def test_benchmark_overlaps_in_long_documents(spark):
    # Made-up texts: one holds the item so often that hits which carried all its words would fill the memory.
    item = [f"t{i}" for i in range(13)]
    changed = [w if i not in (5, 10) else "other" for i, w in enumerate(item)]
    texts = [" ".join(item * 6000)] + [" ".join([*["a"] * before, *changed, *["b"] * 200]) for before in range(110, 136)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.equal_words for r in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    assert found == {0: 13} | {k: 11 for k in range(1, len(texts))}


def test_short_benchmark_items_match_word_for_word(spark):
    texts = {1: "x a b c d e y", 2: "x a b c other e y", 3: "p q r s t u v", 4: "p q r s t u other", 5: "k l m n"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "A b c d e"), (2, "p q r s t u v"), (3, "k l m n")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.equal_words) for r in found} == {(1, 1, 5), (3, 2, 7)}


def test_tokens_equal_the_library_and_decode(spark):
    vocabulary = byte_bpe.load_vocabulary()
    whole = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    texts = ["It's  a\n\n test ", "ñandú 漢字 🙂\u2003x", "x" * 3000, "", None, "a a a", "a a a", "<|endoftext|> 12345"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for resident in (1000, 4, 0):
        encoded = byte_bpe.encode_documents(docs, vocabulary, resident_words=resident)
        found = byte_bpe.decode_documents(encoded, vocabulary).collect()
        assert len(found) == len(texts)
        for r in found:
            text = texts[r.doc_id] or ""
            assert np.frombuffer(r.token_ids, "<u4").tolist() == whole.encode_ordinary(text)
            assert bytes(r.decoded) == text.encode()
    assert byte_bpe.decode_documents(byte_bpe.encode_documents(docs.limit(0), vocabulary), vocabulary).count() == 0


def test_language_model(spark):
    texts = ["a b a b", "A b c", "", None, "new words here", "a b " * 200, "a b " * 200]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, learned int")
    read = lambda text: [*(text or "").lower().split(), "\n"]
    counts = Counter(w for t in texts[:4] for w in read(t))
    total, distinct = sum(counts.values()), len(counts)
    pairs = Counter(p for t in texts[:4] for w in [["\n", *read(t)]] for p in zip(w, w[1:]))
    followers = Counter(first for first, _ in pairs)

    def chance(first, second):
        root = (counts[second] - 0.75 if second in counts else 0.75 * distinct) / total
        if first not in counts:
            return root
        return (max(pairs[first, second] - 0.75, 0) + 0.75 * followers[first] * root) / counts[first]

    # From each state, the known words and one new word share a probability of one.
    assert all(np.isclose(sum(chance(state, w) for w in [*counts, "new"]), 1) for state in counts)
    for pack_bytes, range_bytes in [(1 << 20, 1 << 20), (1, 1 << 20), (8, 3)]:
        found = language_model.score_texts(docs.repartition(2), F.col("doc_id") < 4, pack_bytes=pack_bytes, range_bytes=range_bytes).collect()
        assert sorted(r.doc_id for r in found) == list(range(len(texts)))
        for r in found:
            words = read(texts[r.doc_id])
            base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
            assert abs(r.base_score - base) < 1e-9 and r.score < 0
            assert abs(r.score - sum(log10(chance(*p)) for p in zip(["\n", *words], words))) < 1e-9


def test_language_model_counts_pairs_of_rare_words(spark):
    common = " ".join(f"w{i}" for i in range(1100))
    training = [(0, common)] * 3 + [(0, "rare pair"), (None, "other thing")]
    docs = spark.createDataFrame([*training, (1, "rare pair"), (2, "rare thing")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, F.coalesce("doc_id", F.lit(0)) == 0).collect()}
    assert scores[1] > scores[2] + 1


def test_language_model_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    (row,) = language_model.score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_toxicity_on_texts_not_seen_in_training(spark):
    rng = random.Random(1)
    plain = [f"word{i}" for i in range(80)]
    make = lambda toxic: " ".join(rng.choices(plain, k=40) + (rng.choices(["zorgface", "blimphead"], k=3) if toxic else []))
    labelled = spark.createDataFrame([(make(i % 5 == 0), int(i % 5 == 0), "x") for i in range(400)], "text string, toxic int, n string")
    model = toxicity.train(labelled)
    tests = {i: make(i < 20) for i in range(40)} | {40: None, 41: ""}
    docs = spark.createDataFrame(list(tests.items()), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert all((scores[i] >= 0.7) == (i < 20) for i in tests)
    assert toxicity.without_toxic(docs, model).count() == 22
    assert toxicity.train(labelled.limit(0)).score("zorgface") < 0.01


def test_languages_not_seen_in_training(spark):
    rng = random.Random(2)
    parts = {"en": ["the", "ing", "and", "sh"], "es": ["ción", "que", "los", "ñ"], "de": ["ung", "sch", "ü", "der"]}
    make = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20))
    labelled = [(make(lang), lang) for lang in parts for _ in range(30)] + [("123", "en"), (None, "en"), ("abc", None)]
    model = language_id.train(spark.createDataFrame(labelled, "text string, lang string"))
    tests = [(i, make(lang), lang) for i, lang in enumerate(list(parts) * 5)] + [(90, None, "und"), (91, " 12 !", "und")]
    docs = spark.createDataFrame(tests, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.predict_languages(docs, model).collect()}
    assert found == {i: lang for i, _, lang in tests}


def test_copies_count_once_for_their_language(spark):
    rows = [(f"{a}{b} und {b}{a}", lang) for lang in ("de", "en") for a in "abcdefgh" for b in "rstuvw"]
    copies = [("the same text again", "en")]
    once, often = (spark.createDataFrame(rows + copies * n, "text string, lang string") for n in (1, 300))
    assert np.allclose(language_id.train(once).centroids, language_id.train(often).centroids)
    drawn = [tuple(r) for r in language_id.draw(often, 60).collect()]
    assert 0 < len(drawn) <= 60 and len(set(drawn)) == len(drawn)
