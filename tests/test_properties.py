"""Laws the jobs obey whatever the data: order, partitioning, limits, validation."""

import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from termweave.functions.ranking import with_position
from termweave.plans.prepare import denormalize_release, prepare_release
from termweave.sources.landed import load_landed


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def release(spark, data_dir):
    return load_landed(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def default(release):
    return denormalize_release(prepare_release(release))


def test_partitioning_and_row_order_do_not_matter(release, default):
    shuffled = release.map(lambda _e, df: df.repartition(7).orderBy(F.rand(seed=3)))
    again = denormalize_release(prepare_release(shuffled))
    for name in ("terms", "definitions", "relations", "ids"):
        assert rows(again.as_dict()[name]) == rows(default.as_dict()[name]), name


def test_limit_ids_are_prefixes(release):
    ids = [r["conceptId"] for r in prepare_release(release).ids.orderBy("rank").collect()]
    assert ids == sorted(ids)
    for n in (1, 7, 8):
        limited = [r["conceptId"] for r in prepare_release(release, limit=n).ids.orderBy("rank").collect()]
        assert limited == ids[:n]
    dropped = [r["conceptId"] for r in prepare_release(release, limit=-5).ids.orderBy("rank").collect()]
    assert dropped == ids[:-5]


def test_every_output_row_belongs_to_the_limited_scope(release):
    out = denormalize_release(prepare_release(release, limit=10))
    ids = out.ids.select("conceptId")
    assert out.terms.join(ids, "conceptId", "left_anti").count() == 0
    assert out.definitions.join(ids, "conceptId", "left_anti").count() == 0
    no_end = out.relations.join(ids.withColumnRenamed("conceptId", "sourceId"), "sourceId", "left_anti").join(
        ids.withColumnRenamed("conceptId", "destinationId"), "destinationId", "left_anti"
    )
    assert no_end.count() == 0


def test_every_edge_has_an_end_in_ids(default):
    ids = default.ids.select("conceptId")
    no_end = default.relations.join(ids.withColumnRenamed("conceptId", "sourceId"), "sourceId", "left_anti").join(
        ids.withColumnRenamed("conceptId", "destinationId"), "destinationId", "left_anti"
    )
    assert no_end.count() == 0
    assert default.relations.where("active != 1").count() == 0


def test_positions_match_a_global_row_number(spark):
    df = spark.range(0, 5000, numPartitions=13).select(
        F.format_string("%d", (F.col("id") * 7919) % 5003).alias("k")
    )
    got = with_position(df, "k", "pos")
    want = df.select("k", F.row_number().over(Window.orderBy("k")).cast("long").alias("pos"))
    assert rows(got) == rows(want)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="0123456789æøå ", min_size=1, max_size=6), unique=True, max_size=60))
def test_positions_follow_code_point_order(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(5)
    got = sorted((r["pos"], r["k"]) for r in with_position(df, "k", "pos").collect())
    assert [k for _, k in got] == sorted(keys)
    assert [p for p, _ in got] == list(range(1, len(keys) + 1))
