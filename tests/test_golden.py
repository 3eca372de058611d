from collections import Counter

import pytest

from tests import golden
from termweave.operators.quality import validation_gate, validation_report
from termweave.plans.prepare import denormalize_release, prepare_release
from termweave.sources.landed import load_landed


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory):
    folder = golden.landed_tables(spark, str(tmp_path_factory.mktemp("golden")))
    return load_landed(spark, folder)


@pytest.fixture(scope="module")
def outputs(release):
    prepared = prepare_release(release)
    return prepared, denormalize_release(prepared)


def test_ids_sorted_as_text(outputs):
    _, out = outputs
    assert [tuple(r) for r in out.ids.orderBy("rank").collect()] == golden.EXPECTED_IDS


def test_terms(outputs):
    _, out = outputs
    assert out.terms.columns == [
        "conceptId", "termId", "term", "lc", "typeId", "acceptabilityId", "acceptabilityId_gp"
    ]
    assert rows(out.terms) == Counter(golden.EXPECTED_TERMS)


def test_definitions_keep_gp_duplicates(outputs):
    _, out = outputs
    assert rows(out.definitions) == Counter(golden.EXPECTED_DEFINITIONS)


def test_relations_need_one_end_in_scope(outputs):
    _, out = outputs
    assert rows(out.relations) == Counter(golden.EXPECTED_RELATIONS)


def test_coverage(outputs):
    prepared, _ = outputs
    assert [tuple(r) for r in prepared.coverage().collect()] == golden.EXPECTED_COVERAGE


def test_violations_observe_only(spark, release):
    assert rows(validation_report(release)) == Counter(golden.EXPECTED_VIOLATIONS)
    gate = {r["slot"]: r["passed"] for r in validation_gate(spark, validation_report(release)).collect()}
    assert len(gate) == 16
    assert {s for s, ok in gate.items() if not ok} == {"description_no_no", "language_nn_no"}


@pytest.mark.parametrize("limit,id_filter,ids,n_terms,n_defs,n_rel", golden.PARAMETER_CASES)
def test_parameter_cases(release, limit, id_filter, ids, n_terms, n_defs, n_rel):
    out = denormalize_release(prepare_release(release, limit=limit, id_filter=id_filter))
    assert [r["conceptId"] for r in out.ids.orderBy("rank").collect()] == ids
    assert out.terms.count() == n_terms
    assert out.definitions.count() == n_defs
    assert out.relations.count() == n_rel
    assert out.terms.columns == [
        "conceptId", "termId", "term", "lc", "typeId", "acceptabilityId", "acceptabilityId_gp"
    ]


def test_second_gp_membership_multiplies_rows(spark, tmp_path):
    data = golden.parse()
    extra = dict(data["language_nb_gp_no"][0])
    extra["id"] = "g9"
    data["language_nb_gp_no"].append(extra)
    release = load_landed(spark, golden.landed_tables(spark, str(tmp_path), data))
    terms = rows(denormalize_release(prepare_release(release)).terms)
    assert terms[("100", "n1", "brystsmerte", "nb", "synonym", "tilrådd", "akseptabel")] == 2
