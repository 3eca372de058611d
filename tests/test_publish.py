"""Published tables read back equal the outputs they came from; reruns replace them."""

import os
from collections import Counter

from tests import golden
from termweave.plans.prepare import denormalize_release, prepare_release
from termweave.plans.publish import provenance, publish
from termweave.sources.landed import load_landed


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_round_trip_and_rerun(spark, tmp_path):
    release = load_landed(spark, golden.landed_tables(spark, str(tmp_path / "landed")))
    outputs = denormalize_release(prepare_release(release))
    tables = {**outputs.as_dict(), "provenance": provenance(spark, source="golden")}
    root = str(tmp_path / "published")
    for _ in range(2):
        written = publish(tables, root)
        for name, df in tables.items():
            back = spark.read.parquet(written[name])
            assert back.columns == df.columns
            if name != "provenance":
                assert rows(back) == rows(df), name
    prov = {r["stage"]: r.asDict() for r in spark.read.parquet(os.path.join(root, "provenance")).collect()}
    assert prov["raw"]["parent_stage"] is None and prov["denormalized"]["parent_stage"] == "raw"
    assert all(v is not None for r in prov.values() for k, v in r.items() if k != "parent_stage")
    assert prov["raw"]["date"].endswith("+00:00")
