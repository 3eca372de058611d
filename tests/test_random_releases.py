"""Random tiny releases against the plain-SQL statements.

Ids come from small alphabets so that overlays, repeats, names and
definitions sharing an id, members of unknown components and null keys all
occur; every release here is made up for the test.
"""

import os
from collections import Counter

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import golden
from termweave import queries, queries_sql

CONCEPTS = ["1", "2", "3", "20", "100"]
TEXT_IDS = ["a", "b", "c", "x", "y"]
TYPES = ["FSN", "SYN", "DEF", "777", None]
LANG_SLOTS = [s for s in golden.PATTERNS if s.startswith("language")]
TEXT_SLOTS = [s for s in golden.PATTERNS if s.startswith(("description", "definition"))]
NAMES = ["ids_output", "terms", "definitions", "relations", "restrict_memberships", "validation_report", "annotate_gp"]

concept_row = st.tuples(st.sampled_from(["concept_no", "concept_int"]), st.sampled_from(CONCEPTS),
                        st.sampled_from(["1", "1", "0", "2"]))
text_row = st.tuples(st.sampled_from(TEXT_SLOTS), st.sampled_from(TEXT_IDS), st.sampled_from(["1", "1", "0"]),
                     st.sampled_from(CONCEPTS + ["99"]), st.sampled_from(["no", "en", "NO"]),
                     st.sampled_from(TYPES), st.sampled_from(["t1", "t2"]))
member_row = st.tuples(st.sampled_from(LANG_SLOTS), st.sampled_from(["m1", "m2", "m3", "m4"]),
                       st.sampled_from(["1", "1", "0"]), st.sampled_from(["GB", "US", "701"]),
                       st.sampled_from(TEXT_IDS + ["zz"]), st.sampled_from(["PREF", "ACC", "888"]))
edge_row = st.tuples(st.sampled_from(["relationship_no", "relationship_int"]), st.sampled_from(["r1", "r2", "r3"]),
                     st.sampled_from(["1", "0"]), st.sampled_from(CONCEPTS + ["99"]),
                     st.sampled_from(CONCEPTS + ["99"]), st.just("0"), st.sampled_from(["ISA", "555"]),
                     st.just("800"))
release = st.tuples(
    st.lists(concept_row, min_size=1, max_size=8),
    st.lists(text_row, min_size=1, max_size=14),
    st.lists(member_row, max_size=14),
    st.lists(edge_row, max_size=6),
)


def to_rows(parts):
    lines = [" | ".join(str(v) for v in row) for group in parts for row in group]
    data = golden.parse("\n".join(lines))
    for rows in data.values():
        for row in rows:
            for key, value in row.items():
                if value == "None":
                    row[key] = None
    return data


@settings(max_examples=4, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(release)
def test_random_release_matches_sql(spark, tmp_path_factory, parts):
    folder = golden.landed_tables(spark, str(tmp_path_factory.mktemp("random")), to_rows(parts))
    con = duckdb.connect()
    for t in golden.TABLE_OF.values():
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    for name in NAMES:
        want = Counter(tuple(r) for r in con.sql(getattr(queries_sql, name.upper())).fetchall())
        got = Counter(tuple(r) for r in getattr(queries, name)(spark, folder).collect())
        assert got == want, name
