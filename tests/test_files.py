import os
from collections import Counter

import pytest

from tests import golden
from termweave import catalogue
from termweave.operators.quality import ValidationError
from termweave.plans.extract import extract_release
from termweave.plans.prepare import denormalize_release, prepare_release
from termweave.sources.files import collect_manifest, load_release_files, scan_entity
from termweave.sources.landed import load_landed


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def counts(summary):
    return {r["output"]: r["row_count"] for r in summary.collect()}


@pytest.fixture
def root(tmp_path):
    return golden.write_files(str(tmp_path / "release"))


def test_files_give_the_landed_outputs(spark, root, tmp_path):
    from_files = denormalize_release(prepare_release(load_release_files(spark, root)))
    landed = load_landed(spark, golden.landed_tables(spark, str(tmp_path / "landed")))
    from_tables = denormalize_release(prepare_release(landed))
    for name, df in from_files.as_dict().items():
        assert rows(df) == rows(from_tables.as_dict()[name]), name
    assert rows(from_files.terms) == Counter(golden.EXPECTED_TERMS)


def test_crlf_reordered_and_extra_columns(spark, tmp_path):
    root = golden.write_files(str(tmp_path / "r"), newline="\r\n", reorder=True)
    out = denormalize_release(prepare_release(load_release_files(spark, root)))
    assert rows(out.terms) == Counter(golden.EXPECTED_TERMS)
    assert rows(out.relations) == Counter(golden.EXPECTED_RELATIONS)


def test_text_kept_as_written(spark, tmp_path):
    # Made-up awkward terms: null words, a backslash, an unpaired quote, padding.
    odd = ["NA", "null", "a\\b", 'unpaired "quote', "  padded  ", "dobbel  mellomrom"]
    data = golden.parse()
    for i, text in enumerate(odd):
        row = dict(data["description_no_no"][0])
        row.update(id=f"z{i}", term=text)
        data["description_no_no"].append(row)
    root = golden.write_files(str(tmp_path / "r"), data)
    texts = scan_entity(spark, collect_manifest(spark, root), catalogue.DESCRIPTION)
    got = {r["id"]: r["term"] for r in texts.where("id like 'z%'").collect()}
    assert got == {f"z{i}": t for i, t in enumerate(odd)}


def test_empty_field_is_null_and_header_only_file_is_empty(spark, tmp_path):
    data = golden.parse()
    data["relationship_no"] = []
    data["description_en_int"][0]["languageCode"] = None
    root = golden.write_files(str(tmp_path / "r"), data)
    release = load_release_files(spark, root)
    assert release.relationships.where("slot = 'relationship_no'").count() == 0
    assert release.descriptions.where("id = 'e1' and languageCode is null").count() == 1


def test_extra_files_are_ignored(spark, root):
    strays = [
        "intl_20250101/Full/Terminology/rf2_Concept_Snapshot_INT_20250101.txt",
        "intl_20250101/Snapshot/rf2_Concept_Snapshot_INT_readme.txt",
        "intl_20250101/Snapshot/Terminology/rf2_StatedRelationship_Snapshot_INT_20250101.txt",
        "intl_20250101/Snapshot/Terminology/rf2_concept_snapshot_int_notes.txt",
        "intl_20250101/Snapshot/Terminology/rf2_Concept_Snapshot_INT_20250101.txt.md5",
    ]
    for rel in strays:
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("id\tactive\nzz\t1\n")
    manifest = collect_manifest(spark, root)
    assert len(manifest) == 16
    assert manifest["concept_int"].endswith("Terminology/rf2_Concept_Snapshot_INT_20250101.txt")
    assert manifest["relationship_int"].endswith("rf2__Relationship_Snapshot_INT_20250101.txt")


def test_file_in_parts(spark, root):
    path = collect_manifest(spark, root)["relationship_int"]
    whole = rows(scan_entity(spark, collect_manifest(spark, root), catalogue.RELATIONSHIP))
    with open(path) as fh:
        header, *lines = fh.read().splitlines(keepends=True)
    os.remove(path)
    os.mkdir(path)
    for number, part in enumerate((lines[:1], lines[1:])):
        with open(os.path.join(path, f"part-{number}"), "w") as fh:
            fh.writelines([header, *part])
    assert len(lines) > 1
    assert rows(scan_entity(spark, collect_manifest(spark, root), catalogue.RELATIONSHIP)) == whole


def test_missing_root(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        collect_manifest(spark, str(tmp_path / "nowhere"))


def test_missing_slot_is_named(spark, tmp_path):
    root = golden.write_files(str(tmp_path / "r"), skip=("language_nn_gp_no",))
    with pytest.raises(FileNotFoundError, match="language_nn_gp_no"):
        collect_manifest(spark, root)


def test_two_matching_files_fail(spark, root):
    copy = os.path.join(root, "nat_20250101/Snapshot/Other/rf2_Concept_Snapshot_NO_copy.txt")
    os.makedirs(os.path.dirname(copy))
    with open(copy, "w") as fh:
        fh.write("id\tactive\n")
    with pytest.raises(ValueError, match="concept_no"):
        collect_manifest(spark, root)


def test_non_integer_active_fails_the_job(spark, tmp_path):
    data = golden.parse()
    data["relationship_int"][0]["active"] = "x"
    root = golden.write_files(str(tmp_path / "r"), data)
    release = load_release_files(spark, root)
    with pytest.raises(Exception, match="non-integer active"):
        release.relationships.collect()


def test_strict_validation_writes_nothing(spark, root, tmp_path):
    out = str(tmp_path / "out")
    with pytest.raises(ValidationError):
        extract_release(spark, root, out, strict=True)
    assert not os.path.exists(out)


def test_extract_tables_and_rerun_replaces(spark, root, tmp_path):
    out = str(tmp_path / "out")
    first = counts(extract_release(spark, root, out))
    assert first == {
        "violations": 3, "ids": 4, "terms": 10, "definitions": 4, "relations": 3, "coverage": 1, "provenance": 2,
    }
    assert counts(extract_release(spark, root, out)) == first
    limited = counts(extract_release(spark, root, out, limit=1))
    assert limited["ids"] == 1 and limited["terms"] == 6 and limited["violations"] == 3
    unvalidated = counts(extract_release(spark, root, str(tmp_path / "plain"), validate=False))
    assert "violations" not in unvalidated
    assert {k: v for k, v in first.items() if k != "violations"} == unvalidated


def test_id_filter_text_is_split_without_trimming(spark, root, tmp_path):
    out = counts(extract_release(spark, root, str(tmp_path / "o"), id_filter="20, 100,3"))
    ids = {r["conceptId"] for r in spark.read.parquet(str(tmp_path / "o" / "ids")).collect()}
    assert ids == {"20", "3"} and out["ids"] == 2
