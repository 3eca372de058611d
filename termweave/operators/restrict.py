"""Restrict texts, language members and edges to a concept scope.

All restrictions are equi-joins against a de-duplicated key set, so the key
set can be broadcast when adaptive execution measures it small.  The adaptive
skew-join rule splits a skewed key on the large side only where the key set was
stored first, not where it is made distinct in the same plan.

A scope holds each key at most once (scopes are sets of concept ids).  It
may carry extra key columns (for example ``request_id`` when many subset
requests run together); every restricted row then carries them too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.scope import NORWEGIAN_DESCRIPTIONS


def restrict_texts(
    texts: DataFrame,
    scope: DataFrame,
    *,
    restrict_norwegian: bool,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Keep texts whose ``conceptId`` is in the scope.

    Norwegian descriptions are kept unrestricted when ``restrict_norwegian``
    is false (a run without limit or id filter), so Norwegian names of
    inactive or unknown concepts stay.  With ``keys`` every text is paired
    with each scope key it belongs to; unrestricted rows are not allowed then.
    """
    ids = scope.select(*keys, "conceptId")
    if restrict_norwegian:
        if keys:
            return texts.join(ids, "conceptId", "inner")
        return texts.join(ids, "conceptId", "left_semi")
    if keys:
        raise ValueError("keyed scopes always restrict Norwegian descriptions")
    # The slot is a literal tag, so each side scans only its own slots.
    norwegian = F.col("slot") == NORWEGIAN_DESCRIPTIONS
    restricted = texts.where(~norwegian).join(ids, "conceptId", "left_semi").select(texts.columns)
    return texts.where(norwegian).union(restricted)


def component_ids(descriptions: DataFrame, definitions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Ids of restricted descriptions and definitions with their group.

    ``grp`` is ``no`` for Norwegian texts, ``en_no`` and ``en_int`` for the
    English texts of each package.  Repeats are kept.
    """
    cols = [*keys, F.col("grp").alias("group"), "id"]
    return descriptions.select(*cols).unionByName(definitions.select(*cols))


def restrict_memberships(
    members: DataFrame,
    components: DataFrame,
    *,
    groups: Sequence[str] | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Keep members whose component is a restricted text of the same group.

    Members never cross packages: a national member of an international
    description is dropped.  ``groups`` limits the members considered (all
    by default).  Null components never match.
    """
    if groups is not None:
        members = members.where(F.col("grp").isin(list(groups)))
        components = components.where(F.col("group").isin(list(groups)))
    targets = components.select(
        *keys, F.col("group").alias("grp"), F.col("id").alias("referencedComponentId")
    ).distinct()
    how = "inner" if keys else "left_semi"
    return members.join(targets, ["grp", "referencedComponentId"], how)


def restrict_relationships(edges: DataFrame, scope: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Keep edges with at least one end in the scope.

    The other end may be inactive, unknown or null.  Without keys this is two
    flagging outer joins against the distinct scope ids.  With keys, each edge
    is matched on both ends in one pass and kept once per key.

    A few top-level concepts are the end of a large share of all edges.  Store
    the scope first: adaptive execution then splits the edges of a hot end over
    several tasks, and knows the scope's real size when it thinks of a broadcast.
    """
    ids = scope.select(*keys, "conceptId")
    if not keys:
        src = ids.select(F.col("conceptId").alias("sourceId"), F.lit(True).alias("_tw_src"))
        dst = ids.select(F.col("conceptId").alias("destinationId"), F.lit(True).alias("_tw_dst"))
        return (
            edges.join(src, "sourceId", "left")
            .join(dst, "destinationId", "left")
            .where(F.col("_tw_src").isNotNull() | F.col("_tw_dst").isNotNull())
            .select(edges.columns)
        )
    # One read of the edges: each edge offers its two ends; a match on the
    # destination counts only when the source is not in the same keyed scope,
    # so an edge with both ends in scope appears once per key.
    ends = edges.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.col("sourceId").alias("end"), F.lit(True).alias("by_source")),
                F.struct(F.col("destinationId").alias("end"), F.lit(False).alias("by_source")),
            )
        ).alias("_tw_end"),
    ).select(*edges.columns, F.col("_tw_end.end").alias("conceptId"), F.col("_tw_end.by_source").alias("_tw_src"))
    matched = ends.join(ids, "conceptId", "inner")
    source_in = ids.select(*keys, F.col("conceptId").alias("sourceId"), F.lit(True).alias("_tw_src_in"))
    flagged = matched.join(source_in, [*keys, "sourceId"], "left")
    keep = F.col("_tw_src") | F.col("_tw_src_in").isNull()
    return flagged.where(keep).select(*keys, *edges.columns)
