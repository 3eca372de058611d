"""The ready-made jobs over the hand-made release, with rows worked out by hand."""

from collections import Counter

import pytest

from termweave import queries as q
from termweave.functions.lineage import materialize
from tests import golden


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return golden.landed_tables(spark, str(tmp_path_factory.mktemp("landed")))


def test_decoded_codes(spark, folder):
    edges = {(r.slot, r.id): r.typeId for r in q.decode_relationship_type(spark, folder).collect()}
    assert {k for k, v in edges.items() if v == "555"} == {("relationship_int", "r4"), ("relationship_no", "r4"), ("relationship_no", "r5")}
    assert len(edges) == 6 and set(edges.values()) == {"555", "Is a (attribute)"}
    refsets = Counter(r.refsetId for r in q.decode_dialect(spark, folder).collect())
    assert refsets == {"701": 7, "702": 3, "703": 3, "704": 2, "en-US": 7, "en-GB": 2, "777": 1}
    grades = Counter(r.acceptabilityId for r in q.decode_acceptability(spark, folder).collect())
    assert grades == {"tilrådd": 18, "akseptabel": 6, "888": 1}


def test_validation_scans_each_table_once(spark, folder):
    plan = q.validation_report(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 4
