"""Terms found in notes that arrive as a stream.  All notes are made up for the test."""

import os
import random
from collections import Counter

from termweave.operators.mentions import _marked, find_mentions, wording_index
from termweave.plans.notes import code_notes


def plain_mentions(words, wordings):
    longest = max(map(len, wordings), default=0)
    runs = [(s, s + n) for s in range(len(words)) for n in range(1, longest + 1) if s + n <= len(words) and tuple(words[s : s + n]) in wordings]
    whole = [r for r in runs if not any(o != r and o[0] <= r[0] and r[1] <= o[1] for o in runs)]
    return Counter(" ".join(words[s:e]) for s, e in whole)


def test_mentions_equal_brute_force(spark):
    rng = random.Random(11)
    draw = lambda most: [rng.choice("aabcdef") for _ in range(rng.randrange(most))]
    names = [(str(rng.randrange(30)), draw(5)) for _ in range(60)]
    notes = [(i, draw(40)) for i in range(60)] + [(60, ["a"] * 5000), (61, [])]
    wordings = {tuple(w) for _, w in names if w}
    index = wording_index(spark.createDataFrame(names, "conceptId string, words array<string>"))
    found = find_mentions(spark.createDataFrame(notes, "doc_id long, words array<string>"), index).collect()
    assert {(r.doc_id, r.wording): r.mentions for r in found} == {
        (i, w): n for i, words in notes for w, n in plain_mentions(words, wordings).items()
    }
    for r in found:
        concepts = {c for c, w in names if " ".join(w) == r.wording}
        assert (r.concepts, r.conceptId) == (len(concepts), min(concepts) if len(concepts) == 1 else None)


def test_only_places_of_index_words_are_kept(spark):
    """Notes hold mostly words that lead to no wording; these are never shuffled."""
    index = wording_index(spark.createDataFrame([(str(i), [f"ord{i}"]) for i in range(300)], "conceptId string, words array<string>"))
    words = [f"ord{i}" for i in range(300)] + [f"annet{i}" for i in range(3000)]
    places = spark.createDataFrame([(1, i, w) for i, w in enumerate(words)], "doc_id long, place int, key string")
    kept = [r.key for r in _marked(places, "key", index).collect()]
    assert set(words[:300]) <= set(kept) and len(kept) <= 310


def test_notes_are_coded_once_across_stops(spark, tmp_path):
    arrived, root = str(tmp_path / "arrived"), str(tmp_path / "coded")
    index = wording_index(spark.createDataFrame([("1", ["rødt", "hus"]), ("2", ["hus"])], "conceptId string, words array<string>"))
    schema = "doc_id long, text string"

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(arrived)
        return {(r.doc_id, r.wording, r.mentions) for r in code_notes(stream, index, root).collect()}

    spark.createDataFrame([], schema).write.parquet(arrived)
    assert run() == set()
    spark.createDataFrame([(1, "Et RØDT-hus, hus"), (2, None)], schema).coalesce(1).write.mode("append").parquet(arrived)
    first = {(1, "rødt hus", 1), (1, "hus", 1)}
    assert run() == first
    # As after a stop between writing a batch and recording it.
    commits = os.path.join(root, "progress", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    spark.createDataFrame([(3, "hus\nhus")], schema).coalesce(1).write.mode("append").parquet(arrived)
    assert run() == first | {(3, "hus", 2)}
    assert run() == first | {(3, "hus", 2)}
