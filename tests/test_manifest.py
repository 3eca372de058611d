"""The sixteen slots of a release against listings that lack a file or hold one twice; the paths are made up."""

import pytest

from termweave import catalogue
from termweave.queries import release_manifest

PATHS = {s.name: f"package/Snapshot/Terminology/x{s.pattern}_20240101.txt" for s in catalogue.SLOTS}


def listed(spark, folder, paths):
    spark.createDataFrame([(p, 1) for p in paths], "path string, size_bytes long").write.parquet(f"{folder}/release_files.parquet")
    return release_manifest(spark, str(folder))


def test_each_slot_has_its_file(spark, tmp_path):
    found = listed(spark, tmp_path, [*PATHS.values(), "package/readme.txt"])
    assert {r.slot: r.path for r in found.collect()} == PATHS


@pytest.mark.parametrize("change, message", [(lambda p: p[1:], "no release file"), (lambda p: [*p, p[0].replace("x", "y", 1)], "several release files")])
def test_a_missing_or_double_file_fails_any_use(spark, tmp_path, change, message):
    found = listed(spark, tmp_path, change(list(PATHS.values())))
    with pytest.raises(Exception, match=message):
        found.count()
