"""Expected results of the jobs in ``termweave.queries``, written as plain SQL.

Each constant is a self-contained DuckDB query over the landed tables
(registered as views named ``concept_snapshot``, ``description_snapshot``,
``definition_snapshot``, ``language_snapshot``, ``relationship_snapshot``,
``release_files`` and ``subset_requests``).  They spell every rule out the
long way: slot by slot, with ``EXISTS`` and ``IN`` instead of tuned joins,
and memberships restricted for every language.  The tests compare the Spark
jobs with them.
"""

from __future__ import annotations

_SLOTS = """
slots(slot, entity, package, pattern, lang, grp, dialect, is_gp) AS (VALUES
    ('concept_no', 'concept', 'NO', 'Concept_Snapshot_NO', NULL, NULL, NULL, false),
    ('concept_int', 'concept', 'INT', 'Concept_Snapshot_INT', NULL, NULL, NULL, false),
    ('description_no_no', 'description', 'NO', 'Description_Snapshot-no_NO', 'no', 'no', NULL, false),
    ('description_en_no', 'description', 'NO', 'Description_Snapshot-en_NO', 'en', 'en_no', NULL, false),
    ('description_en_int', 'description', 'INT', 'Description_Snapshot-en_INT', 'en', 'en_int', NULL, false),
    ('definition_no_no', 'definition', 'NO', 'Definition_Snapshot-no_NO', 'no', 'no', NULL, false),
    ('definition_en_no', 'definition', 'NO', 'Definition_Snapshot-en_NO', 'en', 'en_no', NULL, false),
    ('definition_en_int', 'definition', 'INT', 'Definition_Snapshot-en_INT', 'en', 'en_int', NULL, false),
    ('language_nb_no', 'language', 'NO', 'LanguageSnapshot-nb_NO', 'no', 'no', 'nb', false),
    ('language_nb_gp_no', 'language', 'NO', 'LanguageSnapshot-nb-gp_NO', 'no', 'no', 'nb', true),
    ('language_nn_no', 'language', 'NO', 'LanguageSnapshot-nn_NO', 'no', 'no', 'nn', false),
    ('language_nn_gp_no', 'language', 'NO', 'LanguageSnapshot-nn-gp_NO', 'no', 'no', 'nn', true),
    ('language_en_no', 'language', 'NO', 'LanguageSnapshot-en_NO', 'en', 'en_no', NULL, false),
    ('language_en_int', 'language', 'INT', 'LanguageSnapshot-en_INT', 'en', 'en_int', NULL, false),
    ('relationship_no', 'relationship', 'NO', '_Relationship_Snapshot_NO', NULL, NULL, NULL, false),
    ('relationship_int', 'relationship', 'INT', '_Relationship_Snapshot_INT', NULL, NULL, NULL, false)
)"""

_TEXT_TYPE = """CASE t.typeId
        WHEN '900000000000003001' THEN 'fsn'
        WHEN '900000000000013009' THEN 'synonym'
        WHEN '900000000000550004' THEN 'definition'
        ELSE t.typeId END"""

_LOADED = _SLOTS + f""",
con AS (
    SELECT s.slot, c.id, c.active
    FROM concept_snapshot c JOIN slots s ON s.entity = 'concept' AND contains(c.source_file, s.pattern)
),
des AS (
    SELECT s.slot, s.lang, s.grp, t.id, t.active, t.conceptId, t.languageCode, {_TEXT_TYPE} AS typeId, t.term
    FROM description_snapshot t JOIN slots s ON s.entity = 'description' AND contains(t.source_file, s.pattern)
),
def AS (
    SELECT s.slot, s.lang, s.grp, t.id, t.active, t.conceptId, t.languageCode, {_TEXT_TYPE} AS typeId, t.term
    FROM definition_snapshot t JOIN slots s ON s.entity = 'definition' AND contains(t.source_file, s.pattern)
),
lan AS (
    SELECT s.slot, s.lang, s.grp, s.dialect, s.is_gp, l.id, l.active,
        CASE l.refsetId
            WHEN '900000000000508004' THEN 'en-GB'
            WHEN '900000000000509007' THEN 'en-US'
            ELSE l.refsetId END AS refsetId,
        l.referencedComponentId,
        CASE l.acceptabilityId
            WHEN '900000000000548007' THEN 'tilrådd'
            WHEN '900000000000549004' THEN 'akseptabel'
            ELSE l.acceptabilityId END AS acceptabilityId
    FROM language_snapshot l JOIN slots s ON s.entity = 'language' AND contains(l.source_file, s.pattern)
),
rel AS (
    SELECT s.slot, r.id, r.active, r.sourceId, r.destinationId, r.relationshipGroup,
        CASE r.typeId WHEN '116680003' THEN 'Is a (attribute)' ELSE r.typeId END AS typeId,
        r.characteristicTypeId
    FROM relationship_snapshot r JOIN slots s ON s.entity = 'relationship' AND contains(r.source_file, s.pattern)
)"""


def _overlaid(name: str, source: str, ext: str, base: str) -> str:
    return f"""{name} AS (
    SELECT * FROM {source} b
    WHERE NOT (b.slot = '{base}' AND (b.id IS NULL OR EXISTS (
        SELECT 1 FROM {source} e WHERE e.slot = '{ext}' AND e.id = b.id)))
)"""


_OVERLAID = _LOADED + ",\n" + ",\n".join(
    [
        _overlaid("con_o", "con", "concept_no", "concept_int"),
        _overlaid("des_o", "des", "description_en_no", "description_en_int"),
        _overlaid("def_o", "def", "definition_en_no", "definition_en_int"),
        _overlaid("lan_o", "lan", "language_en_no", "language_en_int"),
        _overlaid("rel_o", "rel", "relationship_no", "relationship_int"),
    ]
)

_SCOPED = _OVERLAID + """,
con_a AS (SELECT * FROM con_o WHERE active = 1),
des_a AS (SELECT * FROM des_o WHERE active = 1),
def_a AS (SELECT * FROM def_o WHERE active = 1),
lan_a AS (SELECT * FROM lan_o WHERE active = 1),
rel_a AS (SELECT * FROM rel_o WHERE active = 1),
act_ids AS (SELECT DISTINCT id AS conceptId FROM con_a WHERE id IS NOT NULL),
desc_ids AS (
    SELECT DISTINCT conceptId FROM des_a WHERE slot = 'description_no_no' AND conceptId IS NOT NULL
),
scope AS (SELECT conceptId FROM desc_ids WHERE conceptId IN (SELECT conceptId FROM act_ids)),
ranked AS (SELECT conceptId, row_number() OVER (ORDER BY conceptId) AS rank FROM scope)"""


def _run(limit: int | None) -> str:
    """The chain of a run: ids, restricted slots, annotated members and outputs."""
    ids = "SELECT * FROM ranked" + (f" WHERE rank <= {limit}" if limit else "")
    keep_norwegian = "" if limit else " OR slot = 'description_no_no'"
    return _SCOPED + f""",
ids AS ({ids}),
des_r AS (SELECT * FROM des_a WHERE conceptId IN (SELECT conceptId FROM ids){keep_norwegian}),
def_r AS (SELECT * FROM def_a WHERE conceptId IN (SELECT conceptId FROM ids)),
comp AS (SELECT grp, id FROM des_r UNION ALL SELECT grp, id FROM def_r),
lan_r AS (
    SELECT * FROM lan_a m
    WHERE EXISTS (SELECT 1 FROM comp c WHERE c.grp = m.grp AND c.id = m.referencedComponentId)
),
rel_r AS (
    SELECT * FROM rel_a
    WHERE sourceId IN (SELECT conceptId FROM ids) OR destinationId IN (SELECT conceptId FROM ids)
),
ann AS (
    SELECT g.referencedComponentId, g.dialect AS lc, g.acceptabilityId, p.acceptabilityId AS acceptabilityId_gp
    FROM lan_r g
    LEFT JOIN lan_r p
        ON p.is_gp AND p.dialect = g.dialect AND p.referencedComponentId = g.referencedComponentId
    WHERE g.lang = 'no' AND NOT g.is_gp
),
terms_no AS (
    SELECT d.conceptId, d.id AS termId, d.term, a.lc, d.typeId, a.acceptabilityId, a.acceptabilityId_gp
    FROM des_r d JOIN ann a ON a.referencedComponentId = d.id
    WHERE d.slot = 'description_no_no' AND d.typeId IN ('fsn', 'synonym')
),
terms_en AS (
    SELECT d.conceptId, d.id AS termId, d.term, m.refsetId AS lc, d.typeId, m.acceptabilityId,
        CAST(NULL AS VARCHAR) AS acceptabilityId_gp
    FROM des_r d JOIN lan_r m ON m.referencedComponentId = d.id
    WHERE d.lang = 'en' AND m.lang = 'en' AND d.typeId IN ('fsn', 'synonym')
),
defs_no AS (
    SELECT d.conceptId, d.id AS definitionId, d.term, m.dialect AS lc
    FROM def_r d JOIN lan_r m ON m.referencedComponentId = d.id
    WHERE d.slot = 'definition_no_no' AND m.lang = 'no' AND d.typeId = 'definition'
),
defs_en AS (
    SELECT d.conceptId, d.id AS definitionId, d.term, m.refsetId AS lc
    FROM def_r d JOIN lan_r m ON m.referencedComponentId = d.id
    WHERE d.lang = 'en' AND m.lang = 'en' AND d.typeId = 'definition'
)
"""


_DEFAULT = "WITH " + _run(None)
_LIMITED = "WITH " + _run(50)

_SUBSETS = _DEFAULT.rstrip() + """,
req AS (
    SELECT request_id, id_filter, limit_n,
        coalesce(id_filter <> '', false) AS filtered,
        coalesce(limit_n <> 0, false) AS limited
    FROM subset_requests
),
tok AS (
    SELECT DISTINCT request_id, unnest(string_split(id_filter, ',')) AS conceptId FROM req WHERE filtered
),
sub_f AS (
    SELECT request_id, conceptId FROM tok WHERE conceptId IN (SELECT conceptId FROM scope)
    UNION ALL
    SELECT r.request_id, s.conceptId FROM req r, scope s WHERE NOT r.filtered
),
sub_n AS (
    SELECT f.request_id, f.conceptId, r.limit_n,
        row_number() OVER (PARTITION BY f.request_id ORDER BY f.conceptId) AS rank,
        count(*) OVER (PARTITION BY f.request_id) AS n
    FROM sub_f f JOIN req r USING (request_id)
),
sub_scope AS (
    SELECT request_id, conceptId, rank FROM sub_n
    WHERE limit_n IS NULL OR limit_n = 0
        OR (limit_n > 0 AND rank <= limit_n)
        OR (limit_n < 0 AND rank <= n + limit_n)
),
sdes_r AS (
    SELECT s.request_id, d.*
    FROM des_a d JOIN sub_scope s ON s.conceptId = d.conceptId
    JOIN req r ON r.request_id = s.request_id AND (r.filtered OR r.limited)
    UNION ALL
    SELECT r.request_id, d.*
    FROM des_a d, req r
    WHERE NOT (r.filtered OR r.limited)
        AND (d.slot = 'description_no_no' OR d.conceptId IN (SELECT conceptId FROM scope))
),
sdef_r AS (SELECT s.request_id, d.* FROM def_a d JOIN sub_scope s ON s.conceptId = d.conceptId),
scomp AS (
    SELECT DISTINCT request_id, grp, id FROM (
        SELECT request_id, grp, id FROM sdes_r UNION ALL SELECT request_id, grp, id FROM sdef_r
    )
),
slan_r AS (
    SELECT c.request_id, m.*
    FROM lan_a m JOIN scomp c ON c.grp = m.grp AND c.id = m.referencedComponentId
),
sann AS (
    SELECT g.request_id, g.referencedComponentId, g.dialect AS lc, g.acceptabilityId,
        p.acceptabilityId AS acceptabilityId_gp
    FROM slan_r g
    LEFT JOIN slan_r p
        ON p.is_gp AND p.request_id = g.request_id AND p.dialect = g.dialect
        AND p.referencedComponentId = g.referencedComponentId
    WHERE g.lang = 'no' AND NOT g.is_gp
),
sterms AS (
    SELECT d.request_id, d.conceptId, d.id AS termId, d.term, a.lc, d.typeId, a.acceptabilityId,
        a.acceptabilityId_gp
    FROM sdes_r d JOIN sann a ON a.request_id = d.request_id AND a.referencedComponentId = d.id
    WHERE d.slot = 'description_no_no' AND d.typeId IN ('fsn', 'synonym')
    UNION ALL
    SELECT d.request_id, d.conceptId, d.id, d.term, m.refsetId, d.typeId, m.acceptabilityId,
        CAST(NULL AS VARCHAR)
    FROM sdes_r d JOIN slan_r m ON m.request_id = d.request_id AND m.referencedComponentId = d.id
    WHERE d.lang = 'en' AND m.lang = 'en' AND d.typeId IN ('fsn', 'synonym')
),
sdefs AS (
    SELECT d.request_id, d.conceptId, d.id AS definitionId, d.term,
        CASE WHEN m.lang = 'no' THEN m.dialect ELSE m.refsetId END AS lc
    FROM sdef_r d JOIN slan_r m ON m.request_id = d.request_id AND m.referencedComponentId = d.id
    WHERE m.lang = d.lang AND d.typeId = 'definition'
),
srel AS (
    SELECT r.request_id, e.id, e.active, e.sourceId, e.destinationId, e.relationshipGroup, e.typeId,
        e.characteristicTypeId
    FROM rel_a e, req r
    WHERE EXISTS (SELECT 1 FROM sub_scope s WHERE s.request_id = r.request_id AND s.conceptId = e.sourceId)
        OR EXISTS (SELECT 1 FROM sub_scope s WHERE s.request_id = r.request_id AND s.conceptId = e.destinationId)
)
"""

_VIOLATIONS = """violations AS (
    SELECT slot, id, 'active' AS "column", CAST(active AS VARCHAR) AS value
    FROM (SELECT slot, id, active FROM con UNION ALL SELECT slot, id, active FROM des
          UNION ALL SELECT slot, id, active FROM def UNION ALL SELECT slot, id, active FROM lan)
    WHERE active IS NULL OR active NOT IN (0, 1)
    UNION ALL
    SELECT slot, id, 'languageCode', languageCode
    FROM (SELECT * FROM des UNION ALL SELECT * FROM def)
    WHERE languageCode IS NULL OR languageCode NOT IN ('no', 'en')
    UNION ALL
    SELECT slot, id, 'typeId', typeId
    FROM (SELECT * FROM des UNION ALL SELECT * FROM def)
    WHERE typeId IS NULL OR typeId NOT IN ('synonym', 'fsn', 'definition')
    UNION ALL
    SELECT slot, id, 'acceptabilityId', acceptabilityId
    FROM lan
    WHERE acceptabilityId IS NULL OR acceptabilityId NOT IN ('tilrådd', 'akseptabel')
)"""

_WITH_LOADED = "WITH " + _LOADED
_WITH_OVERLAID = "WITH " + _OVERLAID
_WITH_SCOPED = "WITH " + _SCOPED

DECODE_TEXT_TYPE = _WITH_LOADED + """
SELECT slot, id, typeId FROM des UNION ALL SELECT slot, id, typeId FROM def"""

DECODE_DIALECT = _WITH_LOADED + "\nSELECT slot, id, refsetId FROM lan"

DECODE_ACCEPTABILITY = _WITH_LOADED + "\nSELECT slot, id, acceptabilityId FROM lan"

DECODE_RELATIONSHIP_TYPE = _WITH_LOADED + "\nSELECT slot, id, typeId FROM rel"

VALIDATION_REPORT = _WITH_LOADED + ",\n" + _VIOLATIONS + "\nSELECT * FROM violations"

VALIDATION_GATE = _WITH_LOADED + ",\n" + _VIOLATIONS + """
SELECT s.slot, NOT EXISTS (SELECT 1 FROM violations v WHERE v.slot = s.slot) AS passed FROM slots s"""

OVERLAY_CONCEPTS = _WITH_OVERLAID + "\nSELECT slot, id, active FROM con_o"

OVERLAY_DESCRIPTIONS = _WITH_OVERLAID + """
SELECT slot, id, active, conceptId, term FROM des_o WHERE slot IN ('description_en_no', 'description_en_int')"""

OVERLAY_DEFINITIONS = _WITH_OVERLAID + """
SELECT slot, id, active, conceptId, term FROM def_o WHERE slot IN ('definition_en_no', 'definition_en_int')"""

OVERLAY_MEMBERSHIPS = _WITH_OVERLAID + """
SELECT slot, id, active, refsetId, referencedComponentId, acceptabilityId
FROM lan_o WHERE slot IN ('language_en_no', 'language_en_int')"""

OVERLAY_RELATIONSHIPS = _WITH_OVERLAID + "\nSELECT slot, id, active, sourceId, destinationId FROM rel_o"

ACTIVE_ROWS = _WITH_SCOPED + """
SELECT s.slot, coalesce(c.n, 0) AS row_count
FROM slots s LEFT JOIN (
    SELECT slot, count(*) AS n FROM (
        SELECT slot FROM con_a UNION ALL SELECT slot FROM des_a UNION ALL SELECT slot FROM def_a
        UNION ALL SELECT slot FROM lan_a UNION ALL SELECT slot FROM rel_a
    ) GROUP BY slot
) c ON c.slot = s.slot"""

ACTIVE_CONCEPTS = _WITH_SCOPED + "\nSELECT conceptId FROM act_ids"

DESCRIBED_CONCEPTS = _WITH_SCOPED + "\nSELECT conceptId FROM desc_ids"

CONCEPT_SCOPE = _WITH_SCOPED + "\nSELECT conceptId FROM scope"

COVERAGE_COUNTS = _WITH_SCOPED + """
SELECT (SELECT count(*) FROM act_ids) AS active, (SELECT count(*) FROM desc_ids) AS described,
    (SELECT count(*) FROM scope) AS in_scope"""

IDS_OUTPUT = _WITH_SCOPED + "\nSELECT conceptId, rank FROM ranked"

SCOPE_LIMIT = _WITH_SCOPED + "\nSELECT conceptId, rank FROM ranked WHERE rank <= 50"

SCOPE_NEGATIVE_LIMIT = _WITH_SCOPED + """
SELECT conceptId, rank FROM ranked WHERE rank <= (SELECT count(*) FROM ranked) - 5"""

SCOPE_ID_FILTER = _SUBSETS + "SELECT request_id, conceptId FROM sub_f"

SUBSET_SCOPE = _SUBSETS + "SELECT request_id, conceptId, rank FROM sub_scope"

RESTRICT_TEXTS = _DEFAULT + """SELECT slot, id, conceptId, typeId, term FROM des_r
UNION ALL SELECT slot, id, conceptId, typeId, term FROM def_r"""

RESTRICT_TEXTS_LIMITED = _LIMITED + """SELECT slot, id, conceptId, typeId, term FROM des_r
UNION ALL SELECT slot, id, conceptId, typeId, term FROM def_r"""

COMPONENT_IDS = _DEFAULT + 'SELECT grp AS "group", id FROM comp'

RESTRICT_MEMBERSHIPS = _DEFAULT + """SELECT slot, id, refsetId, referencedComponentId, acceptabilityId
FROM lan_r"""

FILTER_TEXT_TYPE = _DEFAULT + """SELECT slot, id, typeId FROM des_r WHERE typeId IN ('fsn', 'synonym')
UNION ALL SELECT slot, id, typeId FROM def_r WHERE typeId = 'definition'"""

TAG_DIALECT = _DEFAULT + """SELECT slot, id, referencedComponentId,
    CASE WHEN lang = 'no' THEN dialect ELSE refsetId END AS lc
FROM lan_r"""

ANNOTATE_GP = _DEFAULT + "SELECT referencedComponentId, lc, acceptabilityId, acceptabilityId_gp FROM ann"

TERMS = _DEFAULT + "SELECT * FROM terms_no UNION ALL SELECT * FROM terms_en"

TERMS_LIMITED = _LIMITED + "SELECT * FROM terms_no UNION ALL SELECT * FROM terms_en"

TERMS_NORWEGIAN = _DEFAULT + "SELECT * FROM terms_no"

TERMS_ENGLISH = _DEFAULT + "SELECT * FROM terms_en"

GP_ONLY_TERMS = _DEFAULT + """SELECT d.conceptId, d.id AS termId, d.term, p.dialect AS lc,
    p.acceptabilityId AS acceptabilityId_gp
FROM des_r d JOIN lan_r p ON p.is_gp AND p.referencedComponentId = d.id
WHERE d.slot = 'description_no_no' AND d.typeId IN ('fsn', 'synonym')
    AND NOT EXISTS (
        SELECT 1 FROM lan_r g
        WHERE g.lang = 'no' AND NOT g.is_gp AND g.dialect = p.dialect AND g.referencedComponentId = d.id
    )"""

DEFINITIONS = _DEFAULT + "SELECT * FROM defs_no UNION ALL SELECT * FROM defs_en"

DEFINITIONS_LIMITED = _LIMITED + "SELECT * FROM defs_no UNION ALL SELECT * FROM defs_en"

DEFINITIONS_NORWEGIAN = _DEFAULT + "SELECT * FROM defs_no"

DEFINITIONS_ENGLISH = _DEFAULT + "SELECT * FROM defs_en"

RELATIONS = _DEFAULT + """SELECT id, active, sourceId, destinationId, relationshipGroup, typeId,
    characteristicTypeId
FROM rel_r"""

RELATIONS_LIMITED = _LIMITED + """SELECT id, active, sourceId, destinationId, relationshipGroup, typeId,
    characteristicTypeId
FROM rel_r"""

SUBSET_TERMS = _SUBSETS + "SELECT * FROM sterms"

SUBSET_DEFINITIONS = _SUBSETS + "SELECT * FROM sdefs"

SUBSET_RELATIONS = _SUBSETS + "SELECT * FROM srel"

SUBSET_EXTRACTS = _SUBSETS + """SELECT r.request_id,
    (SELECT count(*) FROM sub_scope x WHERE x.request_id = r.request_id) AS ids,
    (SELECT count(*) FROM sterms x WHERE x.request_id = r.request_id) AS terms,
    (SELECT count(*) FROM sdefs x WHERE x.request_id = r.request_id) AS definitions,
    (SELECT count(*) FROM srel x WHERE x.request_id = r.request_id) AS relations
FROM req r"""

RELEASE_MANIFEST = "WITH " + _SLOTS + r""",
candidates AS (
    SELECT DISTINCT path FROM release_files
    WHERE regexp_matches(path, '^[^/]+/Snapshot/([^/]+/)+[^/]*\.txt$')
),
matches AS (
    SELECT s.slot, count(c.path) AS n, min(c.path) AS path
    FROM slots s LEFT JOIN candidates c ON contains(c.path, s.pattern)
    GROUP BY s.slot
)
SELECT slot, CASE WHEN n = 1 THEN path ELSE error('slot ' || slot || ' has ' || n || ' files') END AS path
FROM matches"""

RELEASE_AUDIT = _WITH_SCOPED.replace("WITH ", "WITH RECURSIVE ", 1) + """,
lines AS (
    SELECT 'concept' AS entity, source_file, id, {'a': effectiveTime, 'b': active, 'c': moduleId,
        'd': definitionStatusId}::VARCHAR AS line FROM concept_snapshot
    UNION ALL SELECT 'description', source_file, id, {'a': effectiveTime, 'b': active, 'c': moduleId, 'd': conceptId,
        'e': languageCode, 'f': typeId, 'g': term, 'h': caseSignificanceId}::VARCHAR FROM description_snapshot
    UNION ALL SELECT 'definition', source_file, id, {'a': effectiveTime, 'b': active, 'c': moduleId, 'd': conceptId,
        'e': languageCode, 'f': typeId, 'g': term, 'h': caseSignificanceId}::VARCHAR FROM definition_snapshot
    UNION ALL SELECT 'language', source_file, id, {'a': effectiveTime, 'b': active, 'c': moduleId, 'd': refsetId,
        'e': referencedComponentId, 'f': acceptabilityId}::VARCHAR FROM language_snapshot
    UNION ALL SELECT 'relationship', source_file, id, {'a': effectiveTime, 'b': active, 'c': moduleId, 'd': sourceId,
        'e': destinationId, 'f': relationshipGroup, 'g': typeId, 'h': characteristicTypeId,
        'i': modifierId}::VARCHAR FROM relationship_snapshot
),
edges AS (
    SELECT DISTINCT sourceId AS child, destinationId AS parent FROM rel_a
    WHERE typeId = 'Is a (attribute)' AND sourceId IS NOT NULL AND destinationId IS NOT NULL
),
reach AS (
    SELECT child, parent FROM edges
    UNION
    SELECT r.child, e.parent FROM reach r JOIN edges e ON e.child = r.parent
),
texts AS (SELECT slot, id, conceptId FROM des_a UNION ALL SELECT slot, id, conceptId FROM def_a)
SELECT 'conflict' AS rule, s.slot, l.id, CAST(NULL AS VARCHAR) AS value
FROM lines l JOIN slots s ON s.entity = l.entity AND contains(l.source_file, s.pattern)
WHERE l.id IS NOT NULL GROUP BY s.slot, l.id HAVING count(DISTINCT l.line) > 1
UNION ALL SELECT DISTINCT 'concept', slot, id, conceptId FROM texts t
WHERE NOT EXISTS (SELECT 1 FROM con c WHERE c.id = t.conceptId)
UNION ALL SELECT DISTINCT 'component', slot, id, referencedComponentId FROM lan_a l
WHERE NOT EXISTS (SELECT 1 FROM des d WHERE d.id = l.referencedComponentId)
    AND NOT EXISTS (SELECT 1 FROM def d WHERE d.id = l.referencedComponentId)
UNION ALL SELECT DISTINCT 'source', slot, id, sourceId FROM rel_a r
WHERE NOT EXISTS (SELECT 1 FROM con c WHERE c.id = r.sourceId)
UNION ALL SELECT DISTINCT 'destination', slot, id, destinationId FROM rel_a r
WHERE NOT EXISTS (SELECT 1 FROM con c WHERE c.id = r.destinationId)
UNION ALL SELECT 'cycle', NULL, a.child, min(a.parent)
FROM reach a JOIN reach b ON b.child = a.parent AND b.parent = a.child GROUP BY a.child"""

CONFUSABLE_TERMS = _DEFAULT + r""",
named AS (
    SELECT trim(regexp_replace(lower(nfc_normalize(term)), '\s+', ' ', 'g')) AS wording, conceptId
    FROM terms_no WHERE lc IN ('nb', 'nn') AND term IS NOT NULL
),
wordings AS (
    SELECT wording, length(wording) AS size, count(DISTINCT conceptId) AS concepts, min(conceptId) AS only_one
    FROM named WHERE wording <> '' GROUP BY wording
)
SELECT a.wording AS term_a, b.wording AS term_b, a.concepts AS concepts_a, b.concepts AS concepts_b
FROM wordings a JOIN wordings b ON b.size BETWEEN a.size - 1 AND a.size + 1 AND a.wording < b.wording
WHERE NOT (a.concepts = 1 AND b.concepts = 1 AND a.only_one = b.only_one)
    -- Counted in bytes, of which a character has four at most; the exact test by characters follows.
    AND damerau_levenshtein(a.wording, b.wording) <= 8
    AND len(list_filter(range(0, a.size + 1), lambda i: left(a.wording, i) = left(b.wording, i) AND (
        substr(a.wording, i + 2) = substr(b.wording, i + 2)
        OR substr(a.wording, i + 2) = substr(b.wording, i + 1)
        OR substr(a.wording, i + 1) = substr(b.wording, i + 2)
        OR (substr(a.wording, i + 3) = substr(b.wording, i + 3)
            AND substr(a.wording, i + 1, 1) = substr(b.wording, i + 2, 1)
            AND substr(a.wording, i + 2, 1) = substr(b.wording, i + 1, 1))))) > 0"""

TRANSLATION_MEMORY = _DEFAULT + r""",
names AS (
    SELECT DISTINCT conceptId,
        list_sort(list_distinct(regexp_extract_all(lower(nfc_normalize(term)), '[\p{L}\p{Nd}]+'))) AS words
    FROM des_a WHERE lang = 'en' AND typeId = 'fsn' AND conceptId IN (SELECT conceptId FROM act_ids)
),
numbered AS MATERIALIZED (SELECT row_number() OVER (ORDER BY conceptId, words) AS name, * FROM names WHERE len(words) > 0),
held AS (SELECT name, conceptId, unnest(words) AS word FROM numbered),
weights AS (SELECT word, 1 + ln((SELECT count(*) FROM numbered) / count(*)) AS weight FROM held GROUP BY word),
weighted AS (SELECT * FROM held JOIN weights USING (word)),
totals AS (SELECT name, sum(weight) AS total FROM weighted GROUP BY name),
models AS (
    SELECT conceptId AS modelId, min(term) AS term FROM terms_no
    WHERE lc = 'nb' AND acceptabilityId = 'tilrådd' AND term IS NOT NULL AND conceptId IN (SELECT conceptId FROM ids)
    GROUP BY conceptId
),
common AS (
    SELECT a.conceptId, a.name AS name_a, b.conceptId AS modelId, b.name AS name_b, sum(a.weight) AS shared
    FROM weighted a JOIN weighted b USING (word)
    WHERE a.conceptId NOT IN (SELECT conceptId FROM desc_ids) AND b.conceptId IN (SELECT modelId FROM models)
    GROUP BY ALL
),
alike AS (
    SELECT conceptId, modelId, round(max(shared / (a.total + b.total - shared)), 6) AS likeness
    FROM common JOIN totals a ON a.name = name_a JOIN totals b ON b.name = name_b
    GROUP BY conceptId, modelId
)
SELECT conceptId, rank, modelId, likeness, term
FROM (SELECT *, row_number() OVER (PARTITION BY conceptId ORDER BY likeness DESC, modelId) AS rank FROM alike)
JOIN models USING (modelId)
WHERE rank <= 5"""
