"""Find the terms of a terminology in running text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Values of the index are marked by hash in this many bits, 64 to a row: about 10 MB on every executor, however many there are.
MARKS = 1 << 24


def wording_index(names: DataFrame) -> DataFrame:
    """``key, at, wording, concepts, conceptId``: each distinct word sequence, under its rarest word.

    ``names`` holds ``conceptId`` and the array ``words``; names without words
    are left out.  ``key`` is the word that fewest sequences hold, and ``at`` its
    place, so words like "of" lead to next to nothing.  ``concepts`` counts the
    concepts named so, and ``conceptId`` is the only one, or null.
    """
    wordings = (
        names.where("size(words) > 0")
        .groupBy(F.col("words").alias("wording"))
        .agg(F.count_distinct("conceptId").alias("concepts"), F.min("conceptId").alias("conceptId"))
        .withColumn("conceptId", F.expr("if(concepts = 1, conceptId, null)"))
    )
    holders = wordings.select(F.explode(F.array_distinct("wording")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarest = (
        wordings.select("*", F.posexplode("wording").alias("at", "word"))
        .join(holders, "word")
        .groupBy("wording", "concepts", "conceptId")
        .agg(F.min(F.struct("holders", "at", "word")).alias("rarest"))
    )
    return rarest.select(F.col("rarest.word").alias("key"), "rarest.at", "wording", "concepts", "conceptId")


def find_mentions(notes: DataFrame, index: DataFrame) -> DataFrame:
    """``doc_id, wording, mentions, concepts, conceptId``: the wordings that each note mentions, and how often.

    ``notes`` holds a distinct ``doc_id`` and the array ``words``.  A mention is
    a run of words that equals a wording and lies in no longer mention;
    mentions may overlap.  A wording is looked for only where a note has its
    rarest word.  However many wordings share that word, each place gives one
    run for every length and position that they have, and the run is then
    looked up whole.  Words and runs that can't be in the index are left out
    before any are shuffled.
    """
    places = _marked(notes.select("doc_id", F.posexplode("words").alias("place", "key")), "key", index)
    shapes = index.select("key", "at", F.size("wording").alias("length")).distinct()
    runs = places.join(shapes, "key").select("doc_id", (F.col("place") - F.col("at")).alias("start"), "length").where("start >= 0").distinct()
    cut = runs.join(notes, "doc_id").select("doc_id", "start", F.slice("words", F.col("start") + 1, F.col("length")).alias("wording"))
    found = _marked(cut, "wording", index).join(index.drop("key", "at"), "wording").withColumn("end", F.col("start") + F.size("wording"))
    # Of the runs with one start, the longest holds the others; a later run is held if it ends no later.
    longest = found.groupBy("doc_id", "start").agg(F.max_by(F.struct("end", "wording", "concepts", "conceptId"), "end").alias("m"))
    earlier = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    whole = longest.select("doc_id", "start", "m.*").withColumn("reached", F.max("end").over(earlier))
    return (
        whole.where("reached IS NULL OR end > reached")
        .groupBy("doc_id", F.array_join("wording", " ").alias("wording"))
        .agg(F.count(F.lit(1)).alias("mentions"), F.first("concepts").alias("concepts"), F.first("conceptId").alias("conceptId"))
    )


def _marked(rows: DataFrame, column: str, index: DataFrame) -> DataFrame:
    """Drop rows whose ``column`` has the hash of no value in the index; a few others may stay, for a join to drop."""
    mark = F.pmod(F.xxhash64(column), F.lit(MARKS))
    group, bit = F.shiftright(mark, 6), F.pmod(mark, F.lit(64)).cast("int")
    marks = index.select(group.alias("_group"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    marks = marks.groupBy("_group").agg(F.bit_or("_bit").alias("_bits"))
    held = rows.select("*", group.alias("_group"), bit.alias("_at")).join(F.broadcast(marks), "_group")
    return held.where(F.call_function("getbit", F.col("_bits"), F.col("_at")) == 1).select(rows.columns)
