"""License notices, shared openings and importance sampling against plain Python versions.

All texts, chat turns and ids are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest

from termweave.llm.importance_sampling import resample
from termweave.llm.license_notices import Notice, find_notices
from termweave.llm.prefix_trie import SpillingQueue, shared_prefixes, turn_lists

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


# -- license notices ------------------------------------------------------------

SHORT = (Notice("a", "x y"), Notice("b", "y y z"), Notice("c", "z"))


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["x", "Y", "y", "z", "É", "1"]) + rng.choice([" ", ", ", "\n-"]) for _ in range(rng.randrange(40))) for _ in range(60)]
    texts += [None, "", " .,", texts[0], "x-y " * 30_000]
    docs = spark.createDataFrame([(i // 2 or None, t, "mine", 7) for i, t in enumerate(texts)], "doc_id long, text string, words string, held int")
    found = [(r.doc_id, r.n_words, sorted((m.label, m.start) for m in r.matches)) for r in find_notices(docs, SHORT).collect()]
    want = []
    for i, text in enumerate(texts):
        held = words(text)
        hits = [(n.label, at) for n in SHORT for at in range(len(held)) if held[at : at + len(n.words)] == n.words]
        want.append((i // 2 or None, len(held), sorted(hits)))
    assert sorted(map(str, found)) == sorted(map(str, want))
    assert find_notices(docs.limit(0), SHORT).count() == 0


def test_notices_may_differ_outside_their_phrase(spark):
    notice = Notice("mine", "one two three four five six seven eight nine ten", "four five")
    texts = {
        1: "so: One two three FOUR five six seven eight nine ten.",
        2: "one other three four five six seven eight nine ten",
        3: "one two three four other six seven eight nine ten",
        4: "one two other four five other seven other nine other",
        5: "four five six seven eight nine ten",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: [(m.start, m.likeness < 1) for m in r.matches] for r in find_notices(docs, [notice]).collect()}
    assert found == {1: [(1, False)], 2: [(0, True)], 3: [], 4: [], 5: []}
    with pytest.raises(ValueError, match="phrase"):
        find_notices(docs, [Notice("bad", "one two", "two one")])


# -- shared openings ------------------------------------------------------------


def plain_tree(conversations):
    """Every opening with its totals, from all openings of all conversations."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)
    totals, rows = {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(totals[c][0] for c in children[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        totals[node] = leaves, sum(totals[c][1] for c in children[node]) + (len(members[node]) - 1) * size
        parent = members[node[:-1]][0] if node else None
        digest = sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        rows.append((members[node][0], len(node), parent, len(members[node]), len(children[node]), *totals[node], digest))
    return Counter(rows)


def test_shared_openings_equal_a_plain_tree(spark):
    rng = random.Random(2)
    conversations = {c: tuple(("user", rng.choice("aaé")) for _ in range(rng.randrange(7))) for c in range(300)}
    # One opening holds a third of all conversations, and one conversation has many turns.
    conversations |= {c: (("user", "a"), ("", ""), ("user", "same")) for c in range(300, 450)}
    conversations[450] = (("user", "a"),) * 700
    rows = [(c, n, r or None, t or None, "mine") for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "no conversation", "mine"))
    lists = turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string"))
    empty = spark.createDataFrame([(c, []) for c, turns in conversations.items() if not turns], lists.schema)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that there are several shards
    try:
        found = Counter(tuple(r) for r in shared_prefixes(lists.union(empty), queue_rows=5).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == plain_tree(conversations)
    assert shared_prefixes(lists.limit(0)).count() == 0


def test_turns_come_in_order_with_nulls_first(spark):
    rows = [(1, 2, "u", "c"), (1, None, "u", "a"), (1, 0, "u", "b"), (1, 2, "u", "b"), (1, 2, None, "z")]
    (row,) = turn_lists(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    same = [(1, n, *t) for n, t in enumerate([("u", "a"), ("u", "b"), ("", "z"), ("u", "b"), ("u", "c")])]
    (want,) = turn_lists(spark.createDataFrame(same, "conv_id int, turn int, role string, text string")).collect()
    assert row == want


def test_queue_returns_items_in_order_after_spilling():
    rng, queue, want = random.Random(3), SpillingQueue(most=10), defaultdict(list)
    for item in range(500):
        key = (rng.randrange(9), b"k%d" % rng.randrange(9))
        queue.push(key, item)
        want[key].append(item)
    assert {key: sorted(queue.take(key)) for key in sorted(want)} == want
    assert not queue.held and not queue.runs


# -- importance sampling --------------------------------------------------------


def test_drawn_documents_equal_a_plain_version(spark):
    rng = random.Random(4)
    make = lambda vocabulary: " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(60)))
    texts = [make(["a", "B.", "é", "d-e", "f1"]) for _ in range(80)] + [None, "", "..", "a " * 50_000]
    target = [make(["a", "b", "x"]) for _ in range(9)] + [None]
    runs = lambda text: [crc32(r.encode()) % 50 for w in [words(text)] for r in [*w, *map(" ".join, zip(w, w[1:]))]]
    corpus, wanted = (Counter(b for text in side for b in runs(text)) for side in (texts, target))
    gain = lambda b: floor(1000 * log((wanted[b] + 1) * (corpus.total() + 50) / ((corpus[b] + 1) * (wanted.total() + 50))))
    want, scores = {}, []
    for doc_id, text in enumerate(texts):
        held = runs(text)
        weight = sum(map(gain, held)) // len(held) if held else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + floor(-1000 * log(-log((h + 0.5) / 2**32)))
        want[doc_id] = (len(held), weight, score, None)
        if len(words(text)) >= 20:
            scores.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(scores)[: 25 * len(scores) // 100], 1):
        want[doc_id] = (*want[doc_id][:3], rank)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, rank string, score int")
    drawn = resample(docs.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), percent=25, buckets=50)
    assert {r[0]: tuple(r)[1:] for r in drawn.collect()} == want


def test_sampling_keeps_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (None, "a " * 30), (5, "b " * 30), (5, "b " * 30)], "doc_id long, text string")
    none = spark.createDataFrame([], "text string")
    assert sorted(r["rank"] for r in resample(docs, none, percent=100).collect()) == [1, 2, 3, 4]
    assert resample(docs.limit(0), none, percent=25).count() == 0
