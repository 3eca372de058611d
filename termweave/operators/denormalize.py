"""Denormalize restricted texts and language members into terms and definitions.

Texts and members both grow with the release, so they are joined by sorting,
however small their files look.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave import catalogue

TERM_COLUMNS = ("conceptId", "termId", "term", "lc", "typeId", "acceptabilityId", "acceptabilityId_gp")
DEFINITION_COLUMNS = ("conceptId", "definitionId", "term", "lc")
RELATION_COLUMNS = catalogue.COLUMNS[catalogue.RELATIONSHIP]


def filter_text_type(texts: DataFrame, types: Sequence[str]) -> DataFrame:
    """Keep texts whose decoded ``typeId`` is one of ``types`` (null never is)."""
    return texts.where(F.col("typeId").isin(list(types)))


def fitting_type(descriptions: DataFrame, definitions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Names of type fsn or synonym, and definitions of type definition."""
    return (
        filter_text_type(descriptions, catalogue.TERM_TYPES),
        filter_text_type(definitions, (catalogue.DEFINITION_TYPE,)),
    )


def tag_dialect(members: DataFrame) -> DataFrame:
    """Add ``lc``: nb or nn from the Norwegian refset file, else the decoded refset."""
    return members.withColumn(
        "lc", F.when(F.col("lang") == "no", F.col("dialect")).otherwise(F.col("refsetId"))
    )


def annotate_gp(members: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pair each general Norwegian member with the GP members of its component.

    For each dialect, a general refset row is paired with every GP row of the
    same dialect and component; without one it appears once with a null
    ``acceptabilityId_gp``.  GP rows without a general row give nothing, and
    repeated members multiply rows.
    """
    norwegian = members.where(F.col("lang") == "no")
    general = norwegian.where(~F.col("is_gp")).select(
        *keys, "referencedComponentId", F.col("dialect").alias("lc"), "acceptabilityId"
    )
    gp = norwegian.where(F.col("is_gp")).select(
        *keys,
        "referencedComponentId",
        F.col("dialect").alias("lc"),
        F.col("acceptabilityId").alias("acceptabilityId_gp"),
    )
    return general.join(gp.hint("merge"), [*keys, "referencedComponentId", "lc"], "left")


def _as_targets(members: DataFrame, cols: Sequence) -> DataFrame:
    return members.select(F.col("referencedComponentId").alias("id"), *cols).hint("merge")


def _english_pairs(
    texts: DataFrame, members: DataFrame, witnesses: DataFrame, keys: Sequence[str], cols: Sequence
) -> DataFrame:
    """English texts paired with the English members of their id, as if members were restricted.

    A member only counts when its own package has a restricted text with the
    member's component id.  For a text of the member's own package that text
    is the pair's text itself.  A text of the same entity in the other package
    cannot share the id, because the overlay removed every base row whose id
    the extension also has; so the only other case is a restricted text of
    the *other* entity (``witnesses``: definitions for names, names for
    definitions) in the member's package.  This replaces a semi-join of all
    members with a flag join of the paired rows against a small key set.
    """
    targets = _as_targets(members.where(F.col("lang") == "en"), [F.col("grp").alias("_tw_mgrp"), *cols])
    paired = texts.where(F.col("lang") == "en").join(targets, "id", "inner")
    witness = (
        witnesses.where(F.col("lang") == "en")
        .select(*keys, F.col("grp").alias("_tw_mgrp"), "id")
        .distinct()
        .withColumn("_tw_witness", F.lit(True))
    )
    flagged = paired.join(witness.hint("merge"), [*keys, "_tw_mgrp", "id"], "left")
    keep = (F.col("grp") == F.col("_tw_mgrp")) | F.col("_tw_witness").isNotNull()
    return flagged.where(keep).drop("_tw_mgrp", "_tw_witness")


def terms(
    descriptions: DataFrame,
    members: DataFrame,
    definitions: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """One row per fitting description and dialect membership of its language.

    ``descriptions`` and ``definitions`` are restricted texts (carrying
    ``keys`` such as ``request_id`` when several scopes run together);
    ``members`` are the active overlaid members, unrestricted.  Norwegian
    names pair with annotated bokmål/nynorsk members (so a name only in a GP
    refset gives no row); English names of either package pair with English
    members of a package that holds the component.  The result also carries
    ``lang``.
    """
    texts = filter_text_type(descriptions, catalogue.TERM_TYPES).select(
        *keys, "id", "lang", "grp", "conceptId", "term", "typeId"
    )
    annotated = annotate_gp(members).withColumnRenamed("referencedComponentId", "id")
    norwegian = texts.where(F.col("lang") == "no").join(annotated.hint("merge"), "id", "inner")
    english = _english_pairs(
        texts,
        members,
        definitions,
        keys,
        [F.col("refsetId").alias("lc"), "acceptabilityId", F.lit(None).cast("string").alias("acceptabilityId_gp")],
    )
    out = [*keys, *[c if c != "termId" else F.col("id").alias("termId") for c in TERM_COLUMNS], "lang"]
    return norwegian.select(out).unionByName(english.select(out))


def definitions(
    definition_texts: DataFrame,
    members: DataFrame,
    descriptions: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """One row per fitting definition and dialect membership of its language.

    Norwegian definitions pair with members of all four Norwegian refsets,
    GP ones included and acceptability dropped, so a definition in both the
    general and the GP refset of a dialect gives two identical rows.  Inputs
    as in ``terms``.
    """
    texts = filter_text_type(definition_texts, (catalogue.DEFINITION_TYPE,)).select(
        *keys, "id", "lang", "grp", "conceptId", "term"
    )
    norwegian = texts.where(F.col("lang") == "no").join(
        _as_targets(members.where(F.col("lang") == "no"), [F.col("dialect").alias("lc")]), "id", "inner"
    )
    english = _english_pairs(texts, members, descriptions, keys, [F.col("refsetId").alias("lc")])
    out = [*keys, "conceptId", F.col("id").alias("definitionId"), "term", "lc", "lang"]
    return norwegian.select(out).unionByName(english.select(out))


def relations(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The published relation columns of restricted edges."""
    return edges.select(*keys, *RELATION_COLUMNS)
