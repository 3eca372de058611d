"""Let the national extension override the base edition, then keep active rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave import catalogue
from termweave.sources.release import Release


def overlay_entity(df: DataFrame, entity: str) -> DataFrame:
    """Remove each base-edition row whose id occurs in the paired extension slot.

    The key is the row's own ``id``, whatever either row's ``active`` flag
    says, so an inactive extension row retires an active base row and an
    active one revives an inactive base row.  A base row with a null id is
    removed too; extension rows, and slots without a pair, are untouched.

    Only the base slot goes through the anti-join, against the distinct
    extension ids (pre-aggregated before the shuffle).  It is joined by sorting:
    the planner goes by the size of the files, where a million ids look small
    enough to be sent to the driver and every executor.  Consumers that do not
    read the base slot never run the join, since the slot tags are literals.
    """
    ext_slot, base_slot = catalogue.OVERLAY_PAIRS[entity]
    slot = F.col("slot")
    ext_ids = df.where((slot == ext_slot) & F.col("id").isNotNull()).select("id").distinct()
    base = df.where((slot == base_slot) & F.col("id").isNotNull()).join(ext_ids.hint("merge"), "id", "left_anti")
    return df.where(slot != base_slot).unionByName(base.select(df.columns))


def overlay(release: Release) -> Release:
    """Overlay every entity that has an extension/base pair."""
    return release.map(lambda entity, df: overlay_entity(df, entity))


def active_rows(df: DataFrame) -> DataFrame:
    """Keep rows whose ``active`` equals 1; 0, 2 and null are dropped."""
    return df.where(F.col("active") == 1)


def active_release(release: Release) -> Release:
    """The overlaid release restricted to active rows (overlay first, then filter)."""
    return overlay(release).map(lambda _entity, df: active_rows(df))
