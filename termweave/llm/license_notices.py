"""Find license notices in texts through the rarest words of each notice.

An index holds where the rarest words of every notice stand in it.  A text is
looked up by those of its words that the index holds; each hit says where a notice
would have to start, and hits that agree are one place.  There the words of the
notice are compared with the text, and its mandatory phrase must stand in full.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.common import ascii_lower

#: Words are runs of letters a-z, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The index holds one rare word for so many words of a notice, and one at least.
WORDS_PER_ENTRY = 4
#: The least share of a notice's words, weighted by rarity, that a text must hold in their places.
LIKENESS = 0.8

_TERMS = "array<struct<at: int, word: string, weight: double>>"


@dataclass(frozen=True)
class Notice:
    """A notice in lower-case words, and the phrase of it that may not differ (all of it by default)."""

    label: str
    text: str
    phrase: str | None = None

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def mandatory(self) -> range:
        """The places of the words that may not differ."""
        phrase = (self.phrase or self.text).split()
        for start in range(len(self.words) - len(phrase) + 1):
            if self.words[start : start + len(phrase)] == phrase:
                return range(start, start + len(phrase))
        raise ValueError(f"the notice {self.label} doesn't hold its phrase {self.phrase!r}")


#: Sentences by which well-known licenses are granted or named.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by-4.0", "licensed under cc by 4 0", "cc by 4"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute this software for any purpose"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


def words_of(text: Column) -> Column:
    """The words of a text, A to Z lower-cased; none for null."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(f"({WORD})"), F.lit(1))


def word_weights(docs: DataFrame, notices: Sequence[Notice], text_col: str = "text") -> dict[str, float]:
    """How rare each word of the notices is among all texts: the logarithm of its inverse document frequency."""
    vocabulary = sorted({word for notice in notices for word in notice.words})
    held = F.array_intersect(words_of(F.col(text_col)), _constant(vocabulary, "array<string>"))
    # One row for each word of the notices, and one for the number of texts.
    counts = docs.select(F.explode(F.concat(held, F.array(F.lit("")))).alias("word")).groupBy("word").count().collect()
    found = {row["word"]: row["count"] for row in counts}
    return {word: math.log((found.get("", 0) + 1) / (found.get(word, 0) + 0.5)) for word in vocabulary}


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, matches`` of every row of ``docs``.

    ``matches`` lists the places of notices as ``label``, ``start`` (words from 0)
    and ``likeness`` (0 to 1), in no fixed order.  Notices may overlap, and must
    begin inside the text.  Null and empty texts have no words and no matches.
    Repeated rows and null ids stay, and other columns are ignored.  Whole texts are
    read, however long, in one task each; their time grows with their length, also
    if they repeat one notice.
    """
    if not notices:
        raise ValueError("no notices to look for")
    weights = word_weights(docs, notices, text_col)
    entries: dict[str, list[dict]] = {}
    for number, notice in enumerate(notices):
        rarest = sorted(set(notice.words), key=lambda w: (-weights[w], w))[: max(1, len(notice.words) // WORDS_PER_ENTRY)]
        for at, word in enumerate(notice.words):
            if word in rarest:
                entries.setdefault(word, []).append({"notice": number, "at": at})
    terms = [[{"at": at, "word": w, "weight": weights[w]} for at, w in enumerate(n.words)] for n in notices]
    templates = _constant(
        [
            {"label": n.label, "terms": t, "phrase": [t[at] for at in n.mandatory], "total": sum(weights[w] for w in n.words)}
            for n, t in zip(notices, terms, strict=True)
        ],
        f"array<struct<label: string, terms: {_TERMS}, phrase: {_TERMS}, total: double>>",
    )
    index = _constant(entries, "map<string, array<struct<notice: long, at: int>>>")
    words, held, bits = F.col("words"), F.col("held"), len(notices).bit_length()

    def stands(start: Column, term: Column) -> Column:
        return F.get(words, start + term["at"]).eqNullSafe(term["word"])

    def judged(place: Column) -> Column:
        notice, start = F.get(templates, place.bitwiseAND((1 << bits) - 1).cast("int")), F.shiftright(place, bits).cast("int")
        lost = F.aggregate(notice["terms"], F.lit(0.0), lambda s, t: s + F.when(stands(start, t), 0.0).otherwise(t["weight"]))
        whole = F.forall(notice["phrase"], lambda t: stands(start, t))
        return F.struct(notice["label"].alias("label"), start.alias("start"), F.when(whole, 1 - lost / notice["total"]).alias("likeness"))

    read = docs.select(F.col(id_col), words_of(F.col(text_col)).alias("words")).withColumn(
        "held", F.array_intersect("words", _constant(sorted(entries), "array<string>"))
    )
    hits = F.filter(F.transform(words, lambda w, i: F.when(F.array_contains(held, w), F.struct(w.alias("word"), i.alias("at")))), F.isnotnull)
    # A place is one number, with the notice in its last bits: Spark finds repeated numbers by hashing, repeated structs by comparing all.
    place = lambda hit, entry: F.shiftleft((hit["at"] - entry["at"]).cast("long"), bits) + entry["notice"]
    places = F.flatten(F.transform(hits, lambda hit: F.transform(F.element_at(index, hit["word"]), lambda entry: place(hit, entry))))
    inside = F.filter(F.array_distinct(places), lambda p: p >= 0)
    found = F.filter(F.transform(inside, judged), lambda m: m["likeness"] >= LIKENESS)
    none = F.array().cast("array<struct<label: string, start: int, likeness: double>>")
    return read.select(id_col, F.size("words").cast("long").alias("n_words"), F.when(F.size(held) > 0, found).otherwise(none).alias("matches"))


def _constant(value: object, schema: str) -> Column:
    """A nested value as a literal, which the optimizer works out once."""
    return F.from_json(F.lit(json.dumps(value)), schema)
