"""Physical plans: pushed-down scans, no nested loops, no Python in the hot path."""

import os

import pyarrow.parquet as pq
import pytest

from termweave import catalogue
from termweave.functions import lineage
from termweave.operators.audit import audit_release
from termweave.operators.overlay import active_release, overlay
from termweave.operators.scope import active_concepts, concept_scope, described_concepts
from termweave.plans.prepare import denormalize_release, prepare_release
from termweave.sources.landed import load_landed


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def outputs(spark, data_dir):
    return denormalize_release(prepare_release(load_landed(spark, os.path.join(data_dir, "sf0.001"))))


@pytest.mark.parametrize("name", ["terms", "definitions", "relations", "ids"])
def test_no_nested_loop_or_python(outputs, name):
    text = plan(outputs.as_dict()[name])
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_slot_test_and_columns_reach_the_scan(outputs):
    text = plan(outputs.relations)
    assert "StringContains(source_file,_Relationship_Snapshot_NO)" in text
    assert "ReadSchema: struct<id:string,active:bigint,sourceId:string" in text
    assert "moduleId" not in text.split("ReadSchema")[1].split("\n")[0]


def test_scope_ids_are_not_repeated_for_the_edges(outputs):
    """A scope whose ids are repeated in the plan is broadcast though it is many times larger than it looks."""
    assert "Generate explode" not in plan(outputs.relations)


def test_large_scopes_are_not_broadcast(spark, data_dir, monkeypatch):
    """Ids are stored so tightly that the planner takes a scope of millions for a small table."""
    monkeypatch.setattr(lineage, "BROADCAST_KEYS", 0)
    prepared = prepare_release(load_landed(spark, os.path.join(data_dir, "sf0.001")))
    joins = [line for line in plan(denormalize_release(prepared).relations).splitlines() if "Join [" in line and "LeftOuter" in line]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)


@pytest.mark.parametrize("name", ["terms", "definitions"])
def test_texts_and_members_are_not_broadcast(spark, data_dir, monkeypatch, name):
    """Both grow with the release, also where one package has few of them."""
    monkeypatch.setattr(lineage, "BROADCAST_KEYS", 0)
    prepared = prepare_release(load_landed(spark, os.path.join(data_dir, "sf0.001")))
    joins = [line for line in plan(denormalize_release(prepared).as_dict()[name]).splitlines() if "Join [" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_large_sets_of_known_ids_are_not_broadcast(spark, data_dir, monkeypatch):
    """The audit compares references with the ids of all components."""
    monkeypatch.setattr(lineage, "BROADCAST_KEYS", 0)
    release = load_landed(spark, os.path.join(data_dir, "sf0.001"))
    lines = plan(audit_release(release, active_release(release), [])).splitlines()
    # One for each kind of reference; the overlay's own joins, also by sorting, are on the rows' ids.
    assert sum("SortMergeJoin" in line and "[value#" in line and "LeftAnti" in line for line in lines) >= 4


@pytest.mark.parametrize("entity", catalogue.ENTITIES)
def test_extension_ids_are_not_broadcast(spark, data_dir, entity):
    """How many ids an extension overrides can't be told from the size of its files."""
    release = load_landed(spark, os.path.join(data_dir, "sf0.001"))
    joins = [line for line in plan(overlay(release).table(entity)).splitlines() if "LeftAnti" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_active_concepts_are_not_broadcast(spark, data_dir):
    """The scope compares two sets of concepts that both grow with the release."""
    active = active_release(load_landed(spark, os.path.join(data_dir, "sf0.001")))
    scope = concept_scope(described_concepts(active.descriptions), active_concepts(active.concepts))
    joins = [line for line in plan(scope).splitlines() if "LeftSemi" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_tables_are_stored_in_small_row_groups(spark):
    """A task holds a whole row group of what it reads and of what it writes."""
    table = lineage.materialize(spark.range(0, 6_000_000, 1, 1).selectExpr("xxhash64(id) AS hash"))
    stored = pq.ParquetFile(table.inputFiles()[0].removeprefix("file://")).metadata
    sizes = [stored.row_group(at).total_byte_size for at in range(stored.num_row_groups)]
    assert sum(sizes) > 45_000_000 > max(sizes)
    lineage.discard(table)
