"""Cycles, audits, confusable wordings, glossaries and register counts on small made-up rows."""

import math
import random
from collections import Counter, defaultdict

import pytest

from termweave import queries as q
from termweave.operators.audit import conflicting_lines, unknown_references
from termweave.operators.confusable import confusable_wordings
from termweave.operators.glossary import translation_pairs, word_translations
from tests import golden


def reachable(edges):
    above = defaultdict(set)
    for child, parent in edges:
        above[child].add(parent)
    found = {}
    for start in {n for e in edges for n in e}:
        seen, todo = set(), list(above[start])
        while todo:
            node = todo.pop()
            if node not in seen:
                seen.add(node)
                todo += above[node]
        found[start] = seen
    return found


def test_audit_of_the_hand_made_release(spark, tmp_path):
    found = q.release_audit(spark, golden.landed_tables(spark, str(tmp_path)))
    assert found.columns == ["rule", "slot", "id", "value"]
    assert found.count() == 0


def test_conflicts_and_unknown_references(spark):
    lines = [("s", "1", "x", None), ("s", "1", "x", None), ("s", "2", "x", None), ("s", "2", "x", "y"), ("t", "2", "x", "y"), ("s", None, "a", "b"), ("s", None, "a", "c")]
    found = conflicting_lines(spark.createDataFrame(lines, "slot string, id string, a string, b string"))
    assert [tuple(r) for r in found.collect()] == [("s", "2")]
    rows = spark.createDataFrame([("s", "1", "k"), ("s", "2", "u"), ("s", "2", "u"), ("s", "3", None), ("s", None, "u")], "slot string, id string, ref string")
    known = spark.createDataFrame([("k",), ("k",), (None,)], "id string")
    found = unknown_references(rows, "ref", known).collect()
    assert Counter(tuple(r) for r in found) == Counter([("s", "2", "u"), ("s", "3", None), ("s", None, "u")])


def one_error_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    if len(a) < len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    wrong = [i for i in range(len(a)) if a[i] != b[i]]
    return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])


def test_confusable_wordings_equal_brute_force(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("aåb 𝒳") for _ in range(rng.randrange(6))) for _ in range(150)]
    long = "hjerte " * 300
    texts += [long + "a", long + "b", "x" + long + "a", long[:900] + long[901:] + "a"]
    names = [(str(rng.randrange(40)), t) for t in texts] + [("1", None), ("7", "ab"), ("7", "ba")]
    concepts = defaultdict(set)
    for concept, text in names:
        if text:
            concepts[text].add(concept)
    want = Counter(
        (a, b, len(concepts[a]), len(concepts[b]))
        for a in concepts
        for b in concepts
        if a < b and one_error_apart(a, b) and not (len(concepts[a]) == 1 and concepts[a] == concepts[b])
    )
    df = spark.createDataFrame(names, "conceptId string, wording string")
    assert Counter(tuple(r) for r in confusable_wordings(df.union(df)).collect()) == want
    assert confusable_wordings(df.limit(0)).count() == 0


def test_word_translations_equal_a_plain_version(spark):
    names = [
        ("1", "en", "red house"), ("1", "no", "rødt hus"), ("1", "no", "rødt hus"), ("2", "en", "red house"),
        ("2", "no", "rødt hus"), ("3", "en", "house"), ("3", "no", "hus"), ("3", "no", "et hus"), ("4", "en", "the red red car"),
        ("4", "no", "den røde røde bilen"), ("5", "en", "alone"), ("6", "no", ""), ("6", "en", "empty"),
    ]
    df = spark.createDataFrame([(c, lc, t.split()) for c, lc, t in names], "conceptId string, lc string, words array<string>")
    pairs = [
        (e.split(), n.split())
        for c, lc, e in sorted(set(names))
        if lc == "en"
        for d, ld, n in sorted(set(names))
        if d == c and ld == "no" and n
    ]
    chance = defaultdict(lambda: 1.0)
    for _ in range(4):
        got = defaultdict(float)
        for english, norwegian in pairs:
            for n in norwegian:
                total = sum(chance[e, n] for e in english)
                for e in english:
                    got[e, n] += chance[e, n] / total
        sums = defaultdict(float)
        for (e, _n), share in got.items():
            sums[e] += share
        chance = defaultdict(float, {(e, n): share / sums[e] for (e, n), share in got.items()})
    found = {(r.source, r.target): r.probability for r in word_translations(translation_pairs(df, "en", "no"), 4).collect()}
    assert found == pytest.approx(dict(chance))
    assert word_translations(translation_pairs(df.limit(0), "en", "no"), 2).count() == 0
