"""Find wordings that are a single typing error apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.lineage import discard, materialize


def confusable_wordings(names: DataFrame) -> DataFrame:
    """``term_a, term_b, concepts_a, concepts_b``: pairs of wordings one error apart.

    ``names`` holds ``conceptId`` and ``wording``; repeats change nothing, and
    null or empty wordings are left out.  An error inserts, deletes or replaces
    one character, or swaps two neighbours.  Two wordings that both name the
    same single concept are no pair.

    Nothing is compared that isn't a pair.  Every wording is edited at each of
    its characters, and equality of what comes out decides: without a character
    or with two swapped it is the other wording, and with a gap in place of a
    character it equals the other one with the same gap.  A group of equal gaps
    is no larger than the alphabet.  Edited texts travel as 16-byte digests, so
    the shuffle grows with the number of characters, long texts included.
    """
    named = (
        names.where("wording <> ''")
        .groupBy("wording")
        .agg(F.count_distinct("conceptId").alias("concepts"), F.min("conceptId").alias("only"))
        .withColumn("no", F.monotonically_increasing_id())
    )
    # Written once, so that a repeated task finds the same numbers.
    named = materialize(named, "wordings")
    tasks = int(named.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = (
        named.select("no", "wording")
        .repartition(tasks, "no")
        .select("no", "wording", F.explode(F.expr("sequence(1, char_length(wording))")).alias("at"))
        .selectExpr(
            "no",
            "wording",
            "at",
            "substring(wording, 1, at - 1) AS head",
            "substring(wording, at, 1) AS here",
            "substring(wording, at + 1, 1) AS next",
            "substring(wording, at + 1) AS tail",
        )
    )
    # In a run of equal characters, only the first is left out: the others give the same text.
    edits = places.selectExpr(
        "no",
        """explode(filter(array(
            named_struct('gap', true, 'text', unhex(md5(concat_ws(' ', at, concat(head, tail))))),
            if(at = 1 OR here <> substring(head, -1), named_struct('gap', false, 'text', unhex(md5(concat(head, tail)))), null),
            if(here > next AND next <> '',
               named_struct('gap', false, 'text', unhex(md5(concat(head, next, here, substring(tail, 2))))), null)
        ), e -> e IS NOT NULL)) AS edit""",
    ).select("no", "edit.*")
    edits = materialize(edits, "edits")

    whole = named.selectExpr("no AS other", "unhex(md5(wording)) AS text")
    one_edited = edits.where("NOT gap").join(whole, "text").select("no", "other")
    same_gap = (
        edits.where("gap")
        .groupBy("text")
        .agg(F.array_sort(F.collect_list("no")).alias("members"))
        .where("size(members) > 1")
        .select("members", F.posexplode("members").alias("place", "no"))
        .select("no", F.explode(F.expr("slice(members, place + 2, size(members))")).alias("other"))
    )
    sides = ["wording", "concepts", "only"]
    first = named.select("no", *[F.col(c).alias(f"{c}_1") for c in sides])
    second = named.select(F.col("no").alias("other"), *[F.col(c).alias(f"{c}_2") for c in sides])
    pairs = one_edited.union(same_gap).join(first, "no").join(second, "other")
    pairs = pairs.where("NOT (concepts_1 = 1 AND concepts_2 = 1 AND only_1 = only_2)")
    in_order = F.col("wording_1") < F.col("wording_2")
    result = materialize(
        pairs.select(
            F.least("wording_1", "wording_2").alias("term_a"),
            F.greatest("wording_1", "wording_2").alias("term_b"),
            F.when(in_order, F.col("concepts_1")).otherwise(F.col("concepts_2")).alias("concepts_a"),
            F.when(in_order, F.col("concepts_2")).otherwise(F.col("concepts_1")).alias("concepts_b"),
        ),
        "confusable",
    )
    discard(named, edits)
    return result
