"""A tiny hand-made release with hand-worked expected outputs.

All rows are made up for the tests.  Each input line is the slot, then the
read columns of its entity in order; short names stand for the fixed codes.
"""

from __future__ import annotations

import os

CODES = {
    "FSN": "900000000000003001",
    "SYN": "900000000000013009",
    "DEF": "900000000000550004",
    "GB": "900000000000508004",
    "US": "900000000000509007",
    "PREF": "900000000000548007",
    "ACC": "900000000000549004",
    "ISA": "116680003",
}

ROWS = """
concept_int        | 100 | 1
concept_int        | 20  | 1
concept_int        | 40  | 1
concept_int        | 50  | 1
concept_int        | 60  | 0
concept_no         | 3   | 1
concept_no         | 40  | 0
concept_no         | 60  | 1
description_no_no  | n1 | 1 | 100 | no | SYN | brystsmerte
description_no_no  | n2 | 1 | 100 | no | SYN | vondt i brystet
description_no_no  | n3 | 1 | 20  | no | FSN | "hoste"
description_no_no  | n4 | 1 | 3   | no | SYN | fastlege
description_no_no  | n5 | 1 | 40  | no | SYN | utgått
description_no_no  | n6 | 0 | 50  | no | SYN | feber
description_no_no  | n7 | 1 | 60  | no | 999 | ukjent
description_en_int | e1 | 1 | 100 | en | FSN | Chest pain (finding)
description_en_int | e2 | 1 | 100 | en | SYN | Thoracic pain
description_en_int | e3 | 1 | 20  | en | SYN | Cough
description_en_int | e4 | 1 | 50  | en | SYN | Fever
description_en_no  | e2 | 1 | 100 | en | SYN | Thorax pain
description_en_no  | e5 | 1 | 3   | en | SYN | Family doctor
definition_no_no   | d1 | 1 | 100 | no | DEF | Smerte i brystet
definition_no_no   | d2 | 1 | 20  | no | DEF | Brå utpust
definition_en_int  | f1 | 1 | 100 | en | DEF | Pain in the chest
definition_en_int  | f2 | 1 | 20  | en | DEF | Forced exhalation
definition_en_no   | f2 | 0 | 20  | en | DEF | Forced exhalation
language_nb_no     | b1 | 1 | 701 | n1 | PREF
language_nb_no     | b2 | 1 | 701 | n2 | ACC
language_nb_no     | b3 | 1 | 701 | n3 | PREF
language_nb_no     | b4 | 1 | 701 | n5 | PREF
language_nb_no     | b5 | 1 | 701 | n6 | PREF
language_nb_no     | b6 | 1 | 701 | n7 | PREF
language_nb_no     | b7 | 1 | 701 | d1 | PREF
language_nb_gp_no  | g1 | 1 | 702 | n1 | ACC
language_nb_gp_no  | g2 | 1 | 702 | d1 | PREF
language_nb_gp_no  | g3 | 0 | 702 | n2 | PREF
language_nn_no     | y1 | 1 | 703 | n1 | PREF
language_nn_no     | y2 | 2 | 703 | n4 | PREF
language_nn_no     | y3 | 1 | 703 | n3 | 888
language_nn_gp_no  | h1 | 1 | 704 | n2 | ACC
language_nn_gp_no  | h2 | 1 | 704 | d2 | PREF
language_en_int    | u1 | 1 | US  | e1 | PREF
language_en_int    | u2 | 1 | GB  | e1 | PREF
language_en_int    | u3 | 1 | US  | e2 | ACC
language_en_int    | u4 | 1 | US  | e3 | PREF
language_en_int    | u5 | 1 | US  | e4 | PREF
language_en_int    | u6 | 1 | US  | f1 | PREF
language_en_int    | u7 | 1 | US  | f2 | PREF
language_en_no     | u4 | 1 | US  | e3 | ACC
language_en_no     | v1 | 1 | GB  | e2 | ACC
language_en_no     | v2 | 1 | 777 | e5 | PREF
relationship_int   | r1 | 1 | 100 | 20 | 0 | ISA | 800
relationship_int   | r2 | 1 | 20  | 50 | 0 | ISA | 800
relationship_int   | r3 | 1 | 50  | 40 | 0 | ISA | 800
relationship_int   | r4 | 1 | 100 | 50 | 1 | 555 | 800
relationship_no    | r4 | 0 | 100 | 50 | 1 | 555 | 800
relationship_no    | r5 | 1 | 40  | 3  | 1 | 555 | 800
"""

# All file columns of each entity, in file order; unread ones get fixed values.
FILE_COLUMNS = {
    "concept": ["id", "effectiveTime", "active", "moduleId", "definitionStatusId"],
    "description": [
        "id", "effectiveTime", "active", "moduleId", "conceptId",
        "languageCode", "typeId", "term", "caseSignificanceId",
    ],
    "language": ["id", "effectiveTime", "active", "moduleId", "refsetId", "referencedComponentId", "acceptabilityId"],
    "relationship": [
        "id", "effectiveTime", "active", "moduleId", "sourceId", "destinationId",
        "relationshipGroup", "typeId", "characteristicTypeId", "modifierId",
    ],
}
READ_COLUMNS = {
    "concept": ["id", "active"],
    "description": ["id", "active", "conceptId", "languageCode", "typeId", "term"],
    "language": ["id", "active", "refsetId", "referencedComponentId", "acceptabilityId"],
    "relationship": [
        "id", "active", "sourceId", "destinationId", "relationshipGroup", "typeId", "characteristicTypeId",
    ],
}
TABLE_OF = {
    "concept": "concept_snapshot",
    "description": "description_snapshot",
    "definition": "definition_snapshot",
    "language": "language_snapshot",
    "relationship": "relationship_snapshot",
}
PATTERNS = {
    "concept_no": "Concept_Snapshot_NO",
    "concept_int": "Concept_Snapshot_INT",
    "description_no_no": "Description_Snapshot-no_NO",
    "description_en_no": "Description_Snapshot-en_NO",
    "description_en_int": "Description_Snapshot-en_INT",
    "definition_no_no": "Definition_Snapshot-no_NO",
    "definition_en_no": "Definition_Snapshot-en_NO",
    "definition_en_int": "Definition_Snapshot-en_INT",
    "language_nb_no": "LanguageSnapshot-nb_NO",
    "language_nb_gp_no": "LanguageSnapshot-nb-gp_NO",
    "language_nn_no": "LanguageSnapshot-nn_NO",
    "language_nn_gp_no": "LanguageSnapshot-nn-gp_NO",
    "language_en_no": "LanguageSnapshot-en_NO",
    "language_en_int": "LanguageSnapshot-en_INT",
    "relationship_no": "_Relationship_Snapshot_NO",
    "relationship_int": "_Relationship_Snapshot_INT",
}


def entity_of(slot: str) -> str:
    return slot.split("_")[0]


def layout_of(slot: str) -> str:
    entity = entity_of(slot)
    return "description" if entity == "definition" else entity


def file_path(slot: str) -> str:
    """Relative path of a slot's file; language files one folder deeper."""
    package = "nat_20250101" if slot.endswith("_no") else "intl_20250101"
    folder = "Refset/Language" if slot.startswith("language") else "Terminology"
    return f"{package}/Snapshot/{folder}/rf2_{PATTERNS[slot]}_20250101.txt"


def parse(text: str = ROWS) -> dict[str, list[dict]]:
    """Slot name to rows, each a dict of all file columns (codes expanded)."""
    out: dict[str, list[dict]] = {slot: [] for slot in PATTERNS}
    for line in text.strip().splitlines():
        fields = [f.strip() for f in line.split("|")]
        slot, values = fields[0], fields[1:]
        layout = layout_of(slot)
        row = {c: f"x{c}" for c in FILE_COLUMNS[layout]}
        row["effectiveTime"] = "20250101"
        for name, value in zip(READ_COLUMNS[layout], values):
            row[name] = CODES.get(value, value)
        out[slot].append(row)
    return out


def landed_tables(spark, folder: str, rows: dict[str, list[dict]] | None = None) -> str:
    """Write the release as landed Parquet tables (with ``source_file``)."""
    rows = rows or parse()
    by_table: dict[str, list[dict]] = {}
    for slot, slot_rows in rows.items():
        for row in slot_rows:
            by_table.setdefault(entity_of(slot), []).append({**row, "source_file": file_path(slot)})
    for entity, table in TABLE_OF.items():
        cols = FILE_COLUMNS[layout_of(entity + "_x")] + ["source_file"]
        schema = ", ".join(f"{c} {'bigint' if c == 'active' else 'string'}" for c in cols)
        data = [
            tuple(int(r[c]) if c == "active" and r[c] not in (None, "") else r.get(c) for c in cols)
            for r in by_table.get(entity, [])
        ]
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def write_files(root: str, rows: dict[str, list[dict]] | None = None, *, newline: str = "\n",
                reorder: bool = False, skip: tuple[str, ...] = ()) -> str:
    """Write the release as tab-separated files below ``root``."""
    rows = rows or parse()
    for slot, slot_rows in rows.items():
        if slot in skip:
            continue
        cols = list(FILE_COLUMNS[layout_of(slot)])
        if reorder:
            cols = cols[::-1] + ["extra"]
        path = os.path.join(root, file_path(slot))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\t".join(cols) + newline)
            for row in slot_rows:
                fh.write("\t".join("" if row.get(c) is None else str(row.get(c, "e")) for c in cols) + newline)
    return root


EXPECTED_IDS = [("100", 1), ("20", 2), ("3", 3), ("60", 4)]

EXPECTED_TERMS = [
    ("100", "n1", "brystsmerte", "nb", "synonym", "tilrådd", "akseptabel"),
    ("100", "n1", "brystsmerte", "nn", "synonym", "tilrådd", None),
    ("100", "n2", "vondt i brystet", "nb", "synonym", "akseptabel", None),
    ("20", "n3", '"hoste"', "nb", "fsn", "tilrådd", None),
    ("20", "n3", '"hoste"', "nn", "fsn", "888", None),
    ("40", "n5", "utgått", "nb", "synonym", "tilrådd", None),
    ("100", "e1", "Chest pain (finding)", "en-US", "fsn", "tilrådd", None),
    ("100", "e1", "Chest pain (finding)", "en-GB", "fsn", "tilrådd", None),
    ("100", "e2", "Thorax pain", "en-GB", "synonym", "akseptabel", None),
    ("3", "e5", "Family doctor", "777", "synonym", "tilrådd", None),
]

EXPECTED_DEFINITIONS = [
    ("100", "d1", "Smerte i brystet", "nb"),
    ("100", "d1", "Smerte i brystet", "nb"),
    ("20", "d2", "Brå utpust", "nn"),
    ("100", "f1", "Pain in the chest", "en-US"),
]

EXPECTED_RELATIONS = [
    ("r1", 1, "100", "20", "0", "Is a (attribute)", "800"),
    ("r2", 1, "20", "50", "0", "Is a (attribute)", "800"),
    ("r5", 1, "40", "3", "1", "555", "800"),
]

EXPECTED_COVERAGE = [(5, 5, 4)]

EXPECTED_VIOLATIONS = [
    ("description_no_no", "n7", "typeId", "999"),
    ("language_nn_no", "y2", "active", "2"),
    ("language_nn_no", "y3", "acceptabilityId", "888"),
]

# (limit, id_filter) -> (ids, terms, definitions, relations)
PARAMETER_CASES = [
    (0, None, ["100", "20", "3", "60"], 10, 4, 3),
    (10, None, ["100", "20", "3", "60"], 9, 4, 3),
    (1, None, ["100"], 6, 3, 1),
    (-1, None, ["100", "20", "3"], 9, 4, 3),
    (None, ("20", "40"), ["20"], 2, 1, 2),
    (1, ("3", "20"), ["20"], 2, 1, 2),
    (None, ("50",), [], 0, 0, 0),
]
