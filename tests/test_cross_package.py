"""Members whose component id is a name in one package and a definition in the other."""

import os
from collections import Counter

import duckdb
import pytest

from tests import golden
from termweave import queries

# Made-up rows: x1 is a national English name and an international English
# definition; members of both packages refer to it; w3 refers to a national
# name from the international refset and must be dropped.
EXTRA = """
description_en_no  | x1 | 1 | 100 | en | SYN | Cross name
definition_en_int  | x1 | 1 | 100 | en | DEF | Cross definition
language_en_int    | w1 | 1 | US  | x1 | PREF
language_en_no     | w2 | 1 | GB  | x1 | ACC
language_en_int    | w3 | 1 | US  | e5 | PREF
"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data = golden.parse()
    for slot, rows in golden.parse(EXTRA).items():
        data[slot].extend(rows)
    path = golden.landed_tables(spark, str(tmp_path_factory.mktemp("cross")), data)
    requests = [(1, "100", None), (2, None, None), (3, None, 1)]
    spark.createDataFrame(requests, "request_id bigint, id_filter string, limit_n bigint").write.parquet(
        os.path.join(path, "subset_requests.parquet")
    )
    return path


def test_cross_package_rows(spark, folder):
    terms = Counter(tuple(r) for r in queries.terms(spark, folder).collect())
    assert terms[("100", "x1", "Cross name", "en-US", "synonym", "tilrådd", None)] == 1
    assert terms[("100", "x1", "Cross name", "en-GB", "synonym", "akseptabel", None)] == 1
    defs = Counter(tuple(r) for r in queries.definitions(spark, folder).collect())
    assert defs[("100", "x1", "Cross definition", "en-US")] == 1
    assert defs[("100", "x1", "Cross definition", "en-GB")] == 1
    assert not any(r[1] == "e5" and r[3] == "en-US" for r in terms)
