"""Static description of a release: its slots, schemas, code maps and rules.

A release is an international edition (package ``INT``) plus a national
extension (package ``NO``).  Each package ships tab-separated snapshot files;
the sixteen files the job reads are its *slots*.  Everything here is plain
data so that callers can inspect it, and so that the jobs stay declarative.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

CONCEPT = "concept"
DESCRIPTION = "description"
DEFINITION = "definition"
LANGUAGE = "language"
RELATIONSHIP = "relationship"

ENTITIES = (CONCEPT, DESCRIPTION, DEFINITION, LANGUAGE, RELATIONSHIP)

# Text definitions share the description file layout, and therefore its
# rewrites and validation rules.
SCHEMA_OF = {
    CONCEPT: CONCEPT,
    DESCRIPTION: DESCRIPTION,
    DEFINITION: DESCRIPTION,
    LANGUAGE: LANGUAGE,
    RELATIONSHIP: RELATIONSHIP,
}

# Columns read from each file layout, in output order.  All are text except
# ``active``, which is an integer flag.
COLUMNS = {
    CONCEPT: ("id", "active"),
    DESCRIPTION: ("id", "active", "conceptId", "languageCode", "typeId", "term"),
    LANGUAGE: ("id", "active", "refsetId", "referencedComponentId", "acceptabilityId"),
    RELATIONSHIP: (
        "id",
        "active",
        "sourceId",
        "destinationId",
        "relationshipGroup",
        "typeId",
        "characteristicTypeId",
    ),
}


def columns_of(entity: str) -> tuple[str, ...]:
    return COLUMNS[SCHEMA_OF[entity]]


def schema_of(entity: str) -> T.StructType:
    """Typed schema of the columns read for ``entity`` (all nullable)."""
    return T.StructType(
        [
            T.StructField(name, T.LongType() if name == "active" else T.StringType(), True)
            for name in columns_of(entity)
        ]
    )


@dataclass(frozen=True)
class Slot:
    """One snapshot file of a release.

    ``lang`` is the text language a slot serves (``no`` or ``en``), ``group``
    the package-and-language group that language members may refer to, and
    ``dialect``/``is_gp`` describe the Norwegian language refsets.
    """

    name: str
    entity: str
    package: str
    pattern: str
    lang: str | None = None
    group: str | None = None
    dialect: str | None = None
    is_gp: bool = False


# The sixteen slots and the file-name fragment that identifies each one.
SLOTS = (
    Slot("concept_no", CONCEPT, "NO", "Concept_Snapshot_NO"),
    Slot("concept_int", CONCEPT, "INT", "Concept_Snapshot_INT"),
    Slot("description_no_no", DESCRIPTION, "NO", "Description_Snapshot-no_NO", "no", "no"),
    Slot("description_en_no", DESCRIPTION, "NO", "Description_Snapshot-en_NO", "en", "en_no"),
    Slot("description_en_int", DESCRIPTION, "INT", "Description_Snapshot-en_INT", "en", "en_int"),
    Slot("definition_no_no", DEFINITION, "NO", "Definition_Snapshot-no_NO", "no", "no"),
    Slot("definition_en_no", DEFINITION, "NO", "Definition_Snapshot-en_NO", "en", "en_no"),
    Slot("definition_en_int", DEFINITION, "INT", "Definition_Snapshot-en_INT", "en", "en_int"),
    Slot("language_nb_no", LANGUAGE, "NO", "LanguageSnapshot-nb_NO", "no", "no", "nb"),
    Slot("language_nb_gp_no", LANGUAGE, "NO", "LanguageSnapshot-nb-gp_NO", "no", "no", "nb", True),
    Slot("language_nn_no", LANGUAGE, "NO", "LanguageSnapshot-nn_NO", "no", "no", "nn"),
    Slot("language_nn_gp_no", LANGUAGE, "NO", "LanguageSnapshot-nn-gp_NO", "no", "no", "nn", True),
    Slot("language_en_no", LANGUAGE, "NO", "LanguageSnapshot-en_NO", "en", "en_no"),
    Slot("language_en_int", LANGUAGE, "INT", "LanguageSnapshot-en_INT", "en", "en_int"),
    Slot("relationship_no", RELATIONSHIP, "NO", "_Relationship_Snapshot_NO"),
    Slot("relationship_int", RELATIONSHIP, "INT", "_Relationship_Snapshot_INT"),
)

SLOT_BY_NAME = {slot.name: slot for slot in SLOTS}


def slots_of(entity: str) -> tuple[Slot, ...]:
    return tuple(slot for slot in SLOTS if slot.entity == entity)


# The extension overrides the base edition slot by slot: (extension, base).
OVERLAY_PAIRS = {
    CONCEPT: ("concept_no", "concept_int"),
    DESCRIPTION: ("description_en_no", "description_en_int"),
    DEFINITION: ("definition_en_no", "definition_en_int"),
    LANGUAGE: ("language_en_no", "language_en_int"),
    RELATIONSHIP: ("relationship_no", "relationship_int"),
}

# Code maps applied right after reading; a value is replaced only when it is
# exactly one of these codes.
TEXT_TYPE_CODES = {
    "900000000000003001": "fsn",
    "900000000000013009": "synonym",
    "900000000000550004": "definition",
}
DIALECT_CODES = {
    "900000000000508004": "en-GB",
    "900000000000509007": "en-US",
}
# Preferred and acceptable, in Norwegian (composed Unicode).
ACCEPTABILITY_CODES = {
    "900000000000548007": "tilrådd",
    "900000000000549004": "akseptabel",
}
IS_A = "Is a (attribute)"
RELATIONSHIP_TYPE_CODES = {
    "116680003": IS_A,
}

DECODE_MAPS = {
    DESCRIPTION: {"typeId": TEXT_TYPE_CODES},
    LANGUAGE: {"refsetId": DIALECT_CODES, "acceptabilityId": ACCEPTABILITY_CODES},
    RELATIONSHIP: {"typeId": RELATIONSHIP_TYPE_CODES},
}

# Allowed values per file layout, checked after decoding.  Relationships have
# no rule.
ACTIVE_FLAGS = (0, 1)
VALIDATION_RULES = {
    CONCEPT: {"active": ACTIVE_FLAGS},
    DESCRIPTION: {
        "active": ACTIVE_FLAGS,
        "languageCode": ("no", "en"),
        "typeId": ("synonym", "fsn", "definition"),
    },
    LANGUAGE: {
        "active": ACTIVE_FLAGS,
        "acceptabilityId": tuple(ACCEPTABILITY_CODES.values()),
    },
    RELATIONSHIP: {},
}

TERM_TYPES = ("fsn", "synonym")
DEFINITION_TYPE = "definition"

# Names of the landed tables that hold the lines of each entity's files.
LANDED_TABLES = {
    CONCEPT: "concept_snapshot",
    DESCRIPTION: "description_snapshot",
    DEFINITION: "definition_snapshot",
    LANGUAGE: "language_snapshot",
    RELATIONSHIP: "relationship_snapshot",
}
