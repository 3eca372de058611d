"""Ready-made jobs over a folder of landed release tables.

Every function takes a ``SparkSession`` and the folder that holds the landed
tables (``concept_snapshot.parquet``, ``description_snapshot.parquet``,
``definition_snapshot.parquet``, ``language_snapshot.parquet``,
``relationship_snapshot.parquet``, and for some jobs ``release_files`` and
``subset_requests``) and returns a lazy DataFrame.  "Default parameters"
means no limit and no id filter.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave import catalogue
from termweave.functions.codes import default_rewrites
from termweave.operators import denormalize as dn
from termweave.operators.audit import audit_release
from termweave.operators.confusable import confusable_wordings
from termweave.operators.glossary import translation_pairs, word_translations
from termweave.operators.mentions import wording_index
from termweave.operators.overlay import active_release, overlay
from termweave.functions.lineage import as_keys, materialize, temporary_tables
from termweave.operators.quality import (
    enforce,
    slot_catalogue,
    validation_gate as gate_per_slot,
    validation_report as report_violations,
)
from termweave.operators.restrict import component_ids as components_of
from termweave.operators.scope import active_concepts as active_ids_of
from termweave.operators.scope import apply_limit
from termweave.operators.scope import concept_scope as scope_of
from termweave.operators.scope import coverage_counts as count_coverage
from termweave.operators.scope import described_concepts as described_ids_of
from termweave.plans.prepare import Prepared, denormalize_release, prepare_release
from termweave.plans.publish import provenance, publish, run_output_root
from termweave.sources.landed import landed_lines, landed_paths, load_landed
from termweave.sources.manifest import resolve_manifest
from termweave.sources.release import Release

SAMPLE_LIMIT = 50
DROP_LAST = -5


def _release(spark: SparkSession, folder: str) -> Release:
    return load_landed(spark, folder)


def _every_slot(spark: SparkSession, folder: str) -> Release:
    """The same rows, for jobs that go through all slots alike."""
    return load_landed(spark, folder, every_slot=True)


def _prepared(spark: SparkSession, folder: str, limit: int | None = None) -> Prepared:
    return prepare_release(_release(spark, folder), limit=limit)


def _scope_sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The active and the described concepts, whose common ids are the scope."""
    active = active_release(_release(spark, folder))
    return active_ids_of(active.concepts), described_ids_of(active.descriptions)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "subset_requests.parquet"))


def _slots(df: DataFrame, slots: tuple[str, ...]) -> DataFrame:
    return df.where(F.col("slot").isin(list(slots)))


def _texts(release: Release) -> DataFrame:
    cols = ["slot", "id", "active", "conceptId", "languageCode", "typeId", "term"]
    return release.descriptions.select(cols).unionByName(release.definitions.select(cols))


# -- decoding ---------------------------------------------------------------


def decode_text_type(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded text type of every row of the six description and definition slots."""
    return _texts(_every_slot(spark, folder)).select("slot", "id", "typeId")


def decode_dialect(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded dialect refset of every language member."""
    return _every_slot(spark, folder).memberships.select("slot", "id", "refsetId")


def decode_acceptability(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded acceptability of every language member."""
    return _every_slot(spark, folder).memberships.select("slot", "id", "acceptabilityId")


def decode_relationship_type(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded relationship type of every edge of both relationship slots."""
    return _every_slot(spark, folder).relationships.select("slot", "id", "typeId")


def custom_rewrites(spark: SparkSession, folder: str) -> DataFrame:
    """Validation report under caller rewrites: decode maps plus language-code clean-up.

    Shows the rewrite hook: text files additionally get ``languageCode``
    trimmed and lower-cased before validation, so codes such as ``' en'`` or
    ``'NO'`` no longer count as violations while everything else is checked
    as usual.
    """
    rewrites = default_rewrites()
    rewrites[catalogue.DESCRIPTION] = {
        **rewrites[catalogue.DESCRIPTION],
        "languageCode": F.lower(F.trim(F.col("languageCode"))),
    }
    return report_violations(load_landed(spark, folder, rewrites=rewrites, every_slot=True))


# -- validation -------------------------------------------------------------


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every broken allowed-value rule of every row of the sixteen slots."""
    return report_violations(_every_slot(spark, folder))


def validation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Pass or fail per slot."""
    return gate_per_slot(spark, report_violations(_every_slot(spark, folder)))


def release_audit(spark: SparkSession, folder: str) -> DataFrame:
    """References to unknown ids, ids with conflicting lines, and concepts that are their own ancestors."""
    release = _release(spark, folder)
    lines = [landed_lines(spark, path, entity) for entity, path in landed_paths(folder).items()]
    return audit_release(_every_slot(spark, folder), active_release(release), lines)


# -- overlay and active rows ------------------------------------------------


def _overlaid_pair(spark: SparkSession, folder: str, entity: str, cols: list[str]) -> DataFrame:
    ext, base = catalogue.OVERLAY_PAIRS[entity]
    return _slots(overlay(_release(spark, folder)).table(entity), (ext, base)).select(cols)


def overlay_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Concept rows after the extension overrides the base edition."""
    return _overlaid_pair(spark, folder, catalogue.CONCEPT, ["slot", "id", "active"])


def overlay_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """English description rows of both packages after the overlay."""
    cols = ["slot", "id", "active", "conceptId", "term"]
    return _overlaid_pair(spark, folder, catalogue.DESCRIPTION, cols)


def overlay_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """English definition rows of both packages after the overlay."""
    cols = ["slot", "id", "active", "conceptId", "term"]
    return _overlaid_pair(spark, folder, catalogue.DEFINITION, cols)


def overlay_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """English language members of both packages after the overlay."""
    cols = ["slot", "id", "active", "refsetId", "referencedComponentId", "acceptabilityId"]
    return _overlaid_pair(spark, folder, catalogue.LANGUAGE, cols)


def overlay_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of both packages after the overlay."""
    cols = ["slot", "id", "active", "sourceId", "destinationId"]
    return _overlaid_pair(spark, folder, catalogue.RELATIONSHIP, cols)


def active_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row count per slot of active overlaid rows (16 rows, 0 for an empty slot)."""
    active = active_release(_release(spark, folder))
    counts = reduce(
        DataFrame.unionByName,
        [active.table(e).groupBy("slot").agg(F.count(F.lit(1)).alias("row_count")) for e in catalogue.ENTITIES],
    )
    return (
        slot_catalogue(spark)
        .join(counts, "slot", "left")
        .select("slot", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
    )


# -- scope --------------------------------------------------------------------


def active_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct concepts active in either package after the overlay."""
    return active_ids_of(active_release(_release(spark, folder)).concepts)


def described_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct concepts with an active Norwegian description."""
    return described_ids_of(active_release(_release(spark, folder)).descriptions)


def concept_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Concepts that are active and described in Norwegian."""
    active_ids, described_ids = _scope_sides(spark, folder)
    return scope_of(described_ids, active_ids)


def coverage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the active set, the described set and the scope."""
    active_ids, described_ids = _scope_sides(spark, folder)
    return count_coverage(active_ids, described_ids)


def untranslated_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Active concepts without a Norwegian description, with their English full names.

    A work list for translators: one row per concept and name, and one with a
    null name for a concept that has none.
    """
    active = active_release(_release(spark, folder))
    concepts = active_ids_of(active.concepts).join(described_ids_of(active.descriptions), "conceptId", "left_anti")
    names = active.descriptions.where((F.col("lang") == "en") & (F.col("typeId") == "fsn"))
    return concepts.join(names.select("conceptId", F.col("id").alias("termId"), "term"), "conceptId", "left")


def ids_output(spark: SparkSession, folder: str) -> DataFrame:
    """Published ids: scope concept ids with their rank in string order."""
    return _prepared(spark, folder).ids.select("conceptId", "rank")


def scope_limit(spark: SparkSession, folder: str) -> DataFrame:
    """The first 50 scope ids in string order."""
    return apply_limit(_prepared(spark, folder).ids, SAMPLE_LIMIT).select("conceptId", "rank")


def scope_negative_limit(spark: SparkSession, folder: str) -> DataFrame:
    """The scope without its last 5 ids in string order."""
    return apply_limit(_prepared(spark, folder).ids, DROP_LAST).select("conceptId", "rank")


# -- restriction -------------------------------------------------------------

_TEXT_OUT = ["slot", "id", "conceptId", "typeId", "term"]


def _restricted_texts(prepared: Prepared) -> DataFrame:
    r = prepared.restricted
    return r.descriptions.select(_TEXT_OUT).unionByName(r.definitions.select(_TEXT_OUT))


def restrict_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts restricted to the scope; Norwegian descriptions stay unrestricted."""
    return _restricted_texts(_prepared(spark, folder))


def restrict_texts_limited(spark: SparkSession, folder: str) -> DataFrame:
    """Texts restricted to the first 50 scope ids, Norwegian descriptions included."""
    return _restricted_texts(_prepared(spark, folder, SAMPLE_LIMIT))


def component_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of restricted texts grouped by package and language."""
    r = _prepared(spark, folder).restricted
    return components_of(r.descriptions, r.definitions)


def restrict_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Language members restricted to texts of the same package and language."""
    members = _prepared(spark, folder).restricted.memberships
    return members.select("slot", "id", "refsetId", "referencedComponentId", "acceptabilityId")


def filter_text_type(spark: SparkSession, folder: str) -> DataFrame:
    """Restricted texts whose type fits their file."""
    r = _prepared(spark, folder).restricted
    names, defs = dn.fitting_type(r.descriptions, r.definitions)
    cols = ["slot", "id", "typeId"]
    return names.select(cols).unionByName(defs.select(cols))


def tag_dialect(spark: SparkSession, folder: str) -> DataFrame:
    """Restricted language members with their dialect label."""
    members = _prepared(spark, folder).restricted.memberships
    return dn.tag_dialect(members).select("slot", "id", "referencedComponentId", "lc")


def annotate_gp(spark: SparkSession, folder: str) -> DataFrame:
    """General Norwegian members with the acceptability their GP refset gives."""
    prepared = _prepared(spark, folder)
    r = prepared.restricted
    # A component's members are kept or dropped together, so they can be paired first.  The
    # components then come once per dialect: with the same keys, the pairs stay where they are.
    components = components_of(r.descriptions, r.definitions).where(F.col("group") == "no")
    kept = components.select(F.col("id").alias("referencedComponentId"), F.explode(F.array(F.lit("nb"), F.lit("nn"))).alias("lc"))
    return dn.annotate_gp(prepared.active.memberships).join(kept.distinct(), ["referencedComponentId", "lc"])


# -- outputs ------------------------------------------------------------------


def _outputs(spark: SparkSession, folder: str, limit: int | None = None):
    return denormalize_release(_prepared(spark, folder, limit))


def _terms_of(spark: SparkSession, folder: str, lang: str) -> DataFrame:
    prepared = _prepared(spark, folder)
    r = prepared.restricted
    terms_by_lang = dn.terms(r.descriptions, prepared.active.memberships, r.definitions)
    return terms_by_lang.where(F.col("lang") == lang).drop("lang")


def _definitions_of(spark: SparkSession, folder: str, lang: str) -> DataFrame:
    prepared = _prepared(spark, folder)
    r = prepared.restricted
    definitions_by_lang = dn.definitions(r.definitions, prepared.active.memberships, r.descriptions)
    return definitions_by_lang.where(F.col("lang") == lang).drop("lang")


def terms(spark: SparkSession, folder: str) -> DataFrame:
    """The terms output: Norwegian and English terms, one row per text and membership."""
    return _outputs(spark, folder).terms


def terms_limited(spark: SparkSession, folder: str) -> DataFrame:
    """The terms output for the first 50 scope ids."""
    return _outputs(spark, folder, SAMPLE_LIMIT).terms


def terms_norwegian(spark: SparkSession, folder: str) -> DataFrame:
    """Norwegian terms with GP acceptability."""
    return _terms_of(spark, folder, "no")


def terms_english(spark: SparkSession, folder: str) -> DataFrame:
    """English terms of either package."""
    return _terms_of(spark, folder, "en")


def gp_only_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Norwegian names listed by a GP refset but not by the general refset of that dialect.

    The terms output leaves these out; this report makes them visible.
    """
    r = _prepared(spark, folder).restricted
    norwegian = r.memberships.where(F.col("lang") == "no")
    general = norwegian.where(~F.col("is_gp")).select("referencedComponentId", "dialect")
    gp = norwegian.where(F.col("is_gp")).select(
        "referencedComponentId", "dialect", F.col("acceptabilityId").alias("acceptabilityId_gp")
    )
    gp_only = gp.join(general.distinct(), ["referencedComponentId", "dialect"], "left_anti")
    names = dn.filter_text_type(
        r.descriptions.where(F.col("slot") == "description_no_no"), catalogue.TERM_TYPES
    ).select("conceptId", F.col("id").alias("referencedComponentId"), "term")
    return names.join(gp_only, "referencedComponentId", "inner").select(
        "conceptId",
        F.col("referencedComponentId").alias("termId"),
        "term",
        F.col("dialect").alias("lc"),
        "acceptabilityId_gp",
    )


def definitions(spark: SparkSession, folder: str) -> DataFrame:
    """The definitions output: one row per definition and dialect membership."""
    return _outputs(spark, folder).definitions


def definitions_limited(spark: SparkSession, folder: str) -> DataFrame:
    """The definitions output for the first 50 scope ids."""
    return _outputs(spark, folder, SAMPLE_LIMIT).definitions


def definitions_norwegian(spark: SparkSession, folder: str) -> DataFrame:
    """Norwegian definitions with each bokmål or nynorsk membership, GP included."""
    return _definitions_of(spark, folder, "no")


def definitions_english(spark: SparkSession, folder: str) -> DataFrame:
    """English definitions of either package with their en-US or en-GB memberships."""
    return _definitions_of(spark, folder, "en")


def relations(spark: SparkSession, folder: str) -> DataFrame:
    """The relations output: active edges with at least one end in the scope."""
    return _outputs(spark, folder).relations


def relations_limited(spark: SparkSession, folder: str) -> DataFrame:
    """Active edges with at least one end among the first 50 scope ids."""
    return _outputs(spark, folder, SAMPLE_LIMIT).relations


# -- work lists for terminologists and translators ------------------------------


# -- composite ----------------------------------------------------------------


def prepare_release_stacked(spark: SparkSession, folder: str) -> DataFrame:
    """The raw dataset of a default run: all sixteen restricted slots in one table."""
    return _prepared(spark, folder).stacked()


def denormalize_release_stacked(spark: SparkSession, folder: str) -> DataFrame:
    """The four outputs of a default run in one table, with a ``table`` column."""
    return _outputs(spark, folder).stacked()


def publish_dataset(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Publish the outputs of a default run as tables; return the provenance table.

    The tables go below the session's shared output folder (see
    ``plans.publish.run_output_root``), replacing any earlier run.  With
    ``strict``, a row that breaks an allowed-value rule stops the job before
    anything is written.
    """
    if strict:
        enforce(report_violations(_every_slot(spark, folder)))
    root = run_output_root(spark, "publish_dataset", folder)
    with temporary_tables():
        outputs = _outputs(spark, folder)
        publish({**outputs.as_dict(), "provenance": provenance(spark, source=folder)}, root)
    return spark.read.parquet(os.path.join(root, "provenance"))


# -- subset requests ----------------------------------------------------------


# -- release files ------------------------------------------------------------


def release_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the sixteen slots against the listed release files.

    Fails when a slot has no matching file or several.
    """
    listing = spark.read.parquet(os.path.join(folder, "release_files.parquet"))
    return resolve_manifest(listing.select("path"))
