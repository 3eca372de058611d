"""Prepare a loaded release and denormalize it into the published outputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave import catalogue
from termweave.operators import denormalize as dn
from termweave.operators.overlay import active_release
from termweave.operators.restrict import (
    component_ids,
    restrict_memberships,
    restrict_relationships,
    restrict_texts,
)
from termweave.operators.scope import (
    active_concepts,
    apply_limit,
    concept_scope,
    coverage_counts,
    described_concepts,
    filter_ids,
)
from termweave.functions.lineage import as_keys, materialize
from termweave.functions.ranking import with_position
from termweave.sources.release import Release

@dataclass(frozen=True)
class Prepared:
    """The raw dataset of a run: the active overlaid release restricted to the scope.

    ``active`` holds the active overlaid rows of every slot, unrestricted;
    ``restricted`` the same rows after the scope restriction (concept slots
    are not restricted).  ``scope_ids`` is the final scope (after id filter
    and limit) as a materialized table of ``conceptId``; ``ids`` adds each
    id's ``rank`` in string order, computed only when asked for unless a
    limit needed it already.
    """

    active: Release
    restricted: Release
    active_ids: DataFrame
    described_ids: DataFrame
    scope: DataFrame
    scope_ids: DataFrame
    ranked_ids: DataFrame | None
    restricts_norwegian: bool

    @cached_property
    def ids(self) -> DataFrame:
        """``conceptId`` and ``rank`` (1-based, ascending string order) of the final scope."""
        if self.ranked_ids is not None:
            return self.ranked_ids
        return with_position(self.scope_ids.select("conceptId"), "conceptId", "rank")

    def coverage(self) -> DataFrame:
        """Sizes of the active set, the described set and the scope (before filter and limit)."""
        return coverage_counts(self.active_ids, self.described_ids)

    def stacked(self) -> DataFrame:
        """All sixteen restricted slots in one table (missing columns are null)."""
        tables = [self.restricted.table(e) for e in catalogue.ENTITIES]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def restrict_release(active: Release, ids: DataFrame, *, restrict_norwegian: bool) -> Release:
    """Restrict texts, members and edges of an active release to the scope ids."""
    descriptions = restrict_texts(active.descriptions, ids, restrict_norwegian=restrict_norwegian)
    definitions = restrict_texts(active.definitions, ids, restrict_norwegian=True)
    components = component_ids(descriptions, definitions)
    return Release(
        concepts=active.concepts,
        descriptions=descriptions,
        definitions=definitions,
        memberships=restrict_memberships(active.memberships, components),
        relationships=restrict_relationships(active.relationships, ids),
    )


def prepare_release(
    release: Release,
    *,
    limit: int | None = None,
    id_filter: Sequence[str] | DataFrame | None = None,
) -> Prepared:
    """Overlay, keep active rows, choose the scope and restrict every slot to it.

    The id filter runs before the limit.  A limit of 0 and an empty filter
    mean "not set"; any other limit or filter also restricts Norwegian
    descriptions to the scope.
    """
    active = active_release(release)
    active_ids = active_concepts(active.concepts)
    described_ids = described_concepts(active.descriptions)
    scope = concept_scope(described_ids, active_ids)
    has_filter = id_filter is not None and (isinstance(id_filter, DataFrame) or len(id_filter) > 0)
    filtered = filter_ids(scope, id_filter if has_filter else None)
    if limit:
        # The limit needs positions before anything is restricted.
        ranked_ids = materialize(
            apply_limit(with_position(filtered, "conceptId", "rank"), limit).select("conceptId", "rank"),
            "scope",
        )
        scope_ids = ranked_ids
    else:
        ranked_ids = None
        scope_ids = materialize(filtered, "scope")
    restricts_norwegian = bool(limit) or has_filter
    return Prepared(
        active=active,
        restricted=restrict_release(active, as_keys(scope_ids), restrict_norwegian=restricts_norwegian),
        active_ids=active_ids,
        described_ids=described_ids,
        scope=scope,
        scope_ids=scope_ids,
        ranked_ids=ranked_ids,
        restricts_norwegian=restricts_norwegian,
    )


@dataclass(frozen=True)
class Outputs:
    """The four published outputs of a run.

    ``ids`` (with ranks) is computed only when it is used.
    """

    prepared: Prepared
    terms: DataFrame
    definitions: DataFrame
    relations: DataFrame

    @cached_property
    def ids(self) -> DataFrame:
        return self.prepared.ids.select("conceptId", "rank")

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "ids": self.ids,
            "terms": self.terms,
            "definitions": self.definitions,
            "relations": self.relations,
        }

    def stacked(self) -> DataFrame:
        """The four outputs in one table with a ``table`` column (missing columns null)."""
        parts = [df.select(F.lit(name).alias("table"), *df.columns) for name, df in self.as_dict().items()]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def denormalize_release(prepared: Prepared) -> Outputs:
    """Build ids, terms, definitions and relations from the raw dataset."""
    restricted = prepared.restricted
    members = prepared.active.memberships
    return Outputs(
        prepared=prepared,
        terms=dn.terms(restricted.descriptions, members, restricted.definitions).drop("lang"),
        definitions=dn.definitions(restricted.definitions, members, restricted.descriptions).drop("lang"),
        relations=dn.relations(restricted.relationships),
    )
