"""Jobs without a SQL statement: rewrites and the stacked raw and denormalized datasets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import golden
from termweave import catalogue
from termweave.functions.codes import default_rewrites
from termweave.operators.quality import validation_report
from termweave.plans.prepare import denormalize_release, prepare_release
from termweave.sources.landed import load_landed


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    data = golden.parse()
    # Made-up dirty language codes: padding and upper case.
    data["description_en_int"][0]["languageCode"] = " EN"
    data["description_no_no"][0]["languageCode"] = "NO"
    return golden.landed_tables(spark, str(tmp_path_factory.mktemp("dirty")), data)


def language_code_violations(release):
    return {r["id"] for r in validation_report(release).where("column = 'languageCode'").collect()}


def test_default_rewrites_only_decode(spark, dirty):
    assert language_code_violations(load_landed(spark, dirty)) == {"e1", "n1"}


def test_caller_rewrites_run_before_validation(spark, dirty):
    rewrites = default_rewrites()
    rewrites[catalogue.DESCRIPTION] = {
        **rewrites[catalogue.DESCRIPTION],
        "languageCode": F.lower(F.trim(F.col("languageCode"))),
    }
    release = load_landed(spark, dirty, rewrites=rewrites)
    assert language_code_violations(release) == set()
    # The decode maps still apply, to definitions as well as descriptions.
    assert release.definitions.where("typeId = 'definition'").count() == 5


def test_rewrites_replace_the_defaults(spark, dirty):
    release = load_landed(spark, dirty, rewrites={})
    assert release.descriptions.where(F.col("typeId") == golden.CODES["SYN"]).count() > 0


def test_stacked_raw_dataset_holds_every_restricted_slot(spark, dirty):
    prepared = prepare_release(load_landed(spark, dirty))
    stacked = Counter(r["slot"] for r in prepared.stacked().collect())
    for entity in catalogue.ENTITIES:
        for slot, n in Counter(r["slot"] for r in prepared.restricted.table(entity).collect()).items():
            assert stacked[slot] == n
    # Concept slots are active rows, not restricted to the scope.
    assert stacked["concept_int"] == 3 and stacked["concept_no"] == 2


def test_stacked_outputs(spark, dirty):
    out = denormalize_release(prepare_release(load_landed(spark, dirty)))
    tables = Counter(r["table"] for r in out.stacked().collect())
    assert tables == {"ids": 4, "terms": 10, "definitions": 4, "relations": 3}
