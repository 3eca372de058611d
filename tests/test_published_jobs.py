"""Jobs that write their results, over the hand-made release."""

import os

import pytest

from termweave import queries as q
from termweave.plans.publish import run_output_root
from tests import golden


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = golden.landed_tables(spark, str(tmp_path_factory.mktemp("published")))
    requests = [(1, "100,20", None), (2, None, 1), (3, "unknown", None), (4, None, None)]
    df = spark.createDataFrame(requests, "request_id long, id_filter string, limit_n long")
    df.selectExpr("*", "timestamp '2025-01-01' AS requested_at").write.parquet(os.path.join(folder, "subset_requests.parquet"))
    return folder


def test_strict_publishing_writes_nothing(spark, folder):
    root = run_output_root(spark, "publish_dataset", folder)
    assert not os.path.exists(root)
    with pytest.raises(Exception, match="typeId|violation"):
        q.publish_dataset(spark, folder, strict=True)
    assert not os.path.exists(root)


def test_publishing_again_replaces_the_tables(spark, folder):
    for _ in range(2):
        stages = q.publish_dataset(spark, folder)
        assert {(r.stage, r.parent_stage) for r in stages.collect()} == {("raw", None), ("denormalized", "raw")}
    root = run_output_root(spark, "publish_dataset", folder)
    assert sorted(os.listdir(root)) == ["definitions", "ids", "provenance", "relations", "terms"]
    ids = spark.read.parquet(os.path.join(root, "ids"))
    assert {(r.conceptId, r["rank"]) for r in ids.collect()} == {("100", 1), ("20", 2), ("3", 3), ("60", 4)}


def test_members_are_shuffled_once_for_annotation(spark, folder):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = q.annotate_gp(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # General members, GP members and the components, whose definitions meet the scope first.
    members = [line for line in plan.splitlines() if "Exchange hashpartitioning(referencedComponentId" in line]
    assert len(members) == 3
