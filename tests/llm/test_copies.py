"""Exact copies, near copies, repeated passages and shards, against plain loops over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from termweave.llm import exact_dedup, repeated_passages, sharding, simhash

SCHEMA = "doc_id long, text string, id string, n int, run string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    texts += [texts[0]] * 9 + [None, "", "", " \t", "ä" * 60, "aa" * 200, "aa" * 90]
    for i in range(12):  # near copies, and a passage that many texts share
        own = texts[i].split()
        own[len(own) // 2] = "changed"
        texts += [" ".join(own), f"{i} {texts[3]} end{i}"]
    return [(i * 3 % 101, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA).repartition(5)


def test_exact_groups(docs, rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    for keep, best in (("largest", max), ("smallest", min)):
        found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(docs, keep=keep).collect()}
        assert found == {i: (best(ids), len(ids), i == best(ids)) for ids in groups.values() for i in ids}


def test_exact_groups_keep_one_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    found = exact_dedup.exact_groups(docs).collect()
    assert Counter((r.keep_id, r.kept) for r in found) == {(1, True): 1, (1, False): 2, (None, True): 1}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits=2):
    """Smallest id that each id reaches over fingerprints close to each other."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= bits:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in prints}


def test_near_duplicates(docs, rows):
    found = simhash.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == components(prints)


def test_links_in_a_large_family(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(63)
    prints = {centre} | {centre ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for _ in range(150)}
    numbers = dict(enumerate(sorted(prints)))
    names = {p: i for i, p in numbers.items()}
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long")).collect()
    assert all((r.a ^ r.b).bit_count() <= 2 for r in links)
    reached = {names[r.a] for r in links} | {names[r.b] for r in links}
    assert len(set(components(numbers).values())) == 1 and reached == set(numbers)


def test_repeated_passages(docs, rows):
    first, expected = {}, {}
    for i, text in sorted(rows, key=lambda row: row[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for start in range(len(raw) - 49):
            if first.setdefault(raw[start : start + 50], i) < i:
                gone[start : start + 50] = b"\1" * 50
        expected[i] = (len(raw), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(raw, gone) if not g))
    found = repeated_passages.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_repeated_passages_of_texts_without_an_id_of_their_own(spark):
    rng = random.Random(11)
    make = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    shared, own = make(80), [make(n) for n in (400, 5, 60, 300, 20)]
    texts = [(1, shared), (None, own[0] + shared), (None, own[1] + shared), (None, own[2]), (5, own[3] + shared), (5, own[4] + shared), (5, None)]
    found = repeated_passages.without_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    kept = [(1, shared), (None, own[0]), (None, own[1]), (None, own[2]), (5, own[3]), (5, own[4]), (5, "")]
    assert Counter((r.doc_id, bytes(r.kept).decode()) for r in found) == Counter(kept)


def test_shards_are_even_and_keep_copies_together(docs, rows):
    found = sharding.shard_documents(docs, shards=4).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    copies = [r.shard for r in found if dict(rows)[r.doc_id] == rows[0][1]]
    assert len(copies) == 10 and len(set(copies)) == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    jobs = (exact_dedup.exact_groups, simhash.near_duplicates, sharding.shard_documents, repeated_passages.without_repeats)
    assert [job(none).count() for job in jobs] == [0, 0, 0, 0]


def test_runs_are_compared_block_by_block(monkeypatch):
    """Windows of one anchor in many blocks, against a dictionary of all runs."""
    monkeypatch.setattr(repeated_passages, "BLOCK", 7)
    rng = random.Random(5)
    side, run = repeated_passages.SIDE, repeated_passages.RUN
    sides = [(bytes(rng.choices(b"ab", k=side)), bytes(rng.choices(b"ab", k=side))) for _ in range(6)]
    batches, first, expected = [], {}, set()
    for doc in range(90):
        left, right = rng.choice(sides)[0][rng.randrange(side) :], rng.choice(sides)[1][: rng.randrange(side + 1)]
        text = left + b"x" * repeated_passages.ANCHOR + right
        for start in range(len(text) - run + 1):
            if first.setdefault(text[start : start + run], doc) < doc:
                expected |= {(doc, at) for at in range(start, start + run)}
        window = text.rjust(side + len(text) - len(left), b"\0").ljust(side + run, b"\0") + bytes([len(left), len(text) - len(left)])
        batches.append(pa.record_batch([[1], [doc], [len(left)], [window], [0]], names=["anchor", "doc", "place", "around", "text"]))
    found = [row for batch in repeated_passages._repeated_runs(batches) for row in batch.to_pylist()]
    assert expected and {(r["doc"], at) for r in found for at in range(r["start"], r["stop"])} == expected
