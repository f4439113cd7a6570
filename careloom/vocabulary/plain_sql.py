"""Reference DuckDB SQL for the vocabulary jobs and reports, used to verify them in tests."""

from careloom.extracts.plain_sql import STAYS

_VALIDITY = """
DATE '2020-01-01' AS valid_start_date, DATE '2099-12-31' AS valid_end_date,
NULL::TEXT AS invalid_reason
"""


def _build_clean_column_sql(column: str) -> str:
    whitespace = r"[\t-\r\x{85}\pZ]+"
    return f"""nullif(trim(regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g'), '"'), '')"""


CLEAN_MAPPINGS = f"""
SELECT {_build_clean_column_sql("source_concept")} AS source_concept,
       {_build_clean_column_sql("vocabulary_id")} AS vocabulary_id,
       target_concept_id,
       {_build_clean_column_sql("target_vocabulary_id")} AS target_vocabulary_id
FROM code_mappings
"""

# The seven local vocabularies, with the batch numbers of their metadata concept and their codes.
LOCAL_VOCABULARIES = """
SELECT *, 'Local vocabulary : ' || topic AS vocabulary_name
FROM (VALUES
    ('LV_GENDER', 'gender', 'Gender', 'Gender', 'Gender', 1, 2),
    ('LV_VISIT_FROM', 'visit from', 'Visit from', 'Visit from', 'Visit', 3, 5),
    ('LV_VISIT_TO', 'visit to', 'Visit to', 'Visit to', 'Visit', 4, 6),
    ('LV_DIAGNOSTIC_TYPE', 'diagnostic type', 'Diagnostic type', 'Diagnostic type',
        'Condition Status', 7, 8),
    ('LV_CIM10', 'cim10', 'Condition', 'CIM 10 code', NULL, 9, 10),
    ('LV_MEASUREMENT', 'measurement', 'Measurement', 'Lab Test', 'Measurement', 11, 12),
    ('LV_UNITS', 'units', 'Unit', 'Unit', 'Unit', 13, 14)
) AS listed (vocabulary_id, topic, domain_id, concept_class_id, expected, own_batch, code_batch)
"""

LOCAL_CODES = """
SELECT vocabulary_id, source_code, min(label) AS label
FROM (
    VALUES ('LV_GENDER', 'GENDER:M', 'Sexe masculin'),
           ('LV_GENDER', 'GENDER:F', 'Sexe féminin'),
           ('LV_GENDER', 'GENDER:I', 'Sexe indéterminé'),
           ('LV_DIAGNOSTIC_TYPE', 'DP', 'Diagnostic primaire'),
           ('LV_DIAGNOSTIC_TYPE', 'DR', 'Diagnostic relié'),
           ('LV_DIAGNOSTIC_TYPE', 'DAS', 'Diagnostic associé significatif'),
           ('LV_DIAGNOSTIC_TYPE', 'DAD', 'Diagnostic associé documentaire')
    UNION ALL SELECT 'LV_VISIT_FROM', code, libelle FROM dict_mode_ent
    UNION ALL SELECT 'LV_VISIT_TO', code, libelle FROM dict_mode_sor
    UNION ALL SELECT 'LV_CIM10', coded.diag, 'Local_CIM10_' || coded.diag FROM diag AS coded
    UNION ALL SELECT 'LV_MEASUREMENT', id::TEXT, concept_name FROM dict_lab_concepts
    UNION ALL SELECT 'LV_UNITS', unit_name, 'label_' || unit_name FROM dict_lab_units
) AS listed (vocabulary_id, source_code, label)
WHERE source_code IS NOT NULL
GROUP BY ALL
"""


def _build_added_concepts_sql(first_batch: int, last_batch: int) -> str:
    return f"""
WITH offered AS (
    SELECT own_batch AS batch, vocabulary_name AS concept_name, 'Metadata' AS domain_id,
           'None' AS vocabulary_id, 'Vocabulary' AS concept_class_id,
           listed.vocabulary_id AS concept_code
    FROM ({LOCAL_VOCABULARIES}) AS listed
    UNION ALL
    SELECT code_batch, label, domain_id, vocabulary_id, concept_class_id, source_code
    FROM ({LOCAL_CODES}) JOIN ({LOCAL_VOCABULARIES}) USING (vocabulary_id)
)
SELECT (SELECT greatest(max(concept_id), 1999999999) FROM concept)
           + row_number() OVER (ORDER BY batch, concept_code)
           + dense_rank() OVER (ORDER BY batch) AS concept_id,
       concept_name, domain_id, vocabulary_id, concept_class_id, NULL::TEXT AS standard_concept,
       concept_code, {_VALIDITY}
FROM offered ANTI JOIN concept USING (vocabulary_id, concept_code)
WHERE batch BETWEEN {first_batch} AND {last_batch}
"""


GENDER_CONCEPTS_ADDED = _build_added_concepts_sql(1, 2)
VISIT_MODE_CONCEPTS_ADDED = _build_added_concepts_sql(3, 6)
DIAGNOSIS_CONCEPTS_ADDED = _build_added_concepts_sql(7, 10)
DIAGNOSIS_CODE_CONCEPTS_ADDED = _build_added_concepts_sql(9, 10)
LAB_CONCEPTS_ADDED = _build_added_concepts_sql(11, 14)
ALL_CONCEPTS_ADDED = _build_added_concepts_sql(1, 14)

EXTENDED_CONCEPTS = (
    f"SELECT * FROM concept UNION ALL SELECT * FROM ({ALL_CONCEPTS_ADDED})"
)

VOCABULARY_SUMMARY = f"""
SELECT vocabulary_id, vocabulary_name, 'Local vocabulary' AS vocabulary_reference,
       'v1' AS vocabulary_version, vocabulary_concept_id, count(concept_id) AS n_codes_added,
       min(concept_id) AS first_concept_id, max(concept_id) AS last_concept_id
FROM ({LOCAL_VOCABULARIES})
JOIN (
    SELECT concept_code AS vocabulary_id, min(concept_id) AS vocabulary_concept_id
    FROM ({EXTENDED_CONCEPTS}) AS own
    WHERE own.vocabulary_id = 'None'
    GROUP BY concept_code
) USING (vocabulary_id)
LEFT JOIN ({ALL_CONCEPTS_ADDED}) USING (vocabulary_id)
GROUP BY ALL
"""

WARD_CONCEPTS = """
WITH known AS (SELECT * FROM concept WHERE vocabulary_id = 'LV_WARD')
SELECT concept_id, concept_code, concept_name, false AS is_new FROM known
UNION ALL
SELECT row_number() OVER (ORDER BY um) + (
           SELECT greatest(max(concept_id), 1999999999)
               + if(bool_or(vocabulary_id = 'None' AND concept_code = 'LV_WARD'), 1, 3)
           FROM concept
       ),
       um, 'Unité ' || um, true
FROM (SELECT um FROM rum WHERE um IS NOT NULL EXCEPT SELECT concept_code FROM known)
"""

SOURCE_TO_CONCEPT_MAP = f"""
SELECT source_concept AS source_code, concept_id AS source_concept_id,
       mapping.vocabulary_id AS source_vocabulary_id, NULL::TEXT AS source_code_description,
       target_concept_id, min(target_vocabulary_id) AS target_vocabulary_id, {_VALIDITY}
FROM ({CLEAN_MAPPINGS}) AS mapping
JOIN ({EXTENDED_CONCEPTS}) AS coded
  ON coded.vocabulary_id = mapping.vocabulary_id AND concept_code = source_concept
WHERE target_concept_id IS NOT NULL
GROUP BY source_concept, concept_id, mapping.vocabulary_id, target_concept_id
"""

EDGES_ADDED = f"""
WITH pairs AS ({SOURCE_TO_CONCEPT_MAP})
SELECT *, {_VALIDITY}
FROM (
    SELECT source_concept_id, target_concept_id, 'Maps to' FROM pairs
    UNION SELECT target_concept_id, source_concept_id, 'Is mapped to' FROM pairs
    EXCEPT SELECT concept_id_1, concept_id_2, relationship_id FROM concept_relationship
) AS edges (concept_id_1, concept_id_2, relationship_id)
"""

VOCABULARY_VERSION_CHANGES = f"""
WITH code_mappings AS (FROM main.code_mappings UNION ALL FROM extra_mappings),
published AS (FROM edition_concept WHERE concept_id < 2000000000),
upgraded AS (
    FROM published
    UNION ALL
    SELECT * REPLACE (
        NULL AS standard_concept, coalesce(invalid_reason, 'D') AS invalid_reason,
        least(valid_end_date, greatest(valid_start_date, DATE '2024-12-31')) AS valid_end_date)
    FROM concept ANTI JOIN published USING (concept_id) WHERE concept_id < 2000000000
), pairs AS ({SOURCE_TO_CONCEPT_MAP}),
hand_made (concept_id_1, concept_id_2, relationship_id) AS (
    SELECT source_concept_id, target_concept_id, 'Maps to' FROM pairs
    UNION SELECT target_concept_id, source_concept_id, 'Is mapped to' FROM pairs
), compared AS (
    SELECT concept_id, n.vocabulary_id, n.concept_code, NULL::BIGINT AS related_concept_id,
           NULL AS relationship_id, o.concept_id AS old_id, n.concept_id AS new_id,
           o.invalid_reason AS old_reason, n.invalid_reason AS new_reason
    FROM upgraded n LEFT JOIN concept o USING (concept_id)
    WHERE n IS DISTINCT FROM o
    UNION ALL
    SELECT concept_id_1, NULL, NULL, concept_id_2, relationship_id, o.concept_id_1, n.concept_id_1,
           o.invalid_reason, n.invalid_reason
    FROM edition_relationship n
    FULL JOIN concept_relationship o USING (concept_id_1, concept_id_2, relationship_id)
    WHERE n IS DISTINCT FROM o AND greatest(concept_id_1, concept_id_2) < 2000000000
      AND (concept_id_1, concept_id_2, relationship_id) NOT IN (SELECT * FROM hand_made)
)
SELECT concept_id, vocabulary_id, concept_code,
       CASE WHEN old_id IS NULL THEN 'added'
            WHEN new_id IS NULL THEN 'removed'
            WHEN old_reason IS NULL AND new_reason IS NOT NULL THEN 'retired'
            WHEN old_reason IS NOT NULL AND new_reason IS NULL THEN 'reinstated'
            ELSE 'revised' END AS change,
       related_concept_id, relationship_id
FROM compared
"""

LOCAL_CODE_MAP = f"""
SELECT DISTINCT code.vocabulary_id, source_code, mapping.target_concept_id AS mapped_concept_id,
       standard.concept_id AS target_concept_id
FROM ({LOCAL_CODES}) AS code
JOIN ({LOCAL_VOCABULARIES}) USING (vocabulary_id)
LEFT JOIN ({CLEAN_MAPPINGS}) AS mapping
  ON mapping.vocabulary_id = code.vocabulary_id AND source_concept = source_code
 AND mapping.target_concept_id IS NOT NULL
LEFT JOIN concept AS standard
  ON concept_id = mapping.target_concept_id AND standard_concept = 'S'
 AND standard.domain_id = expected
WHERE expected IS NOT NULL AND (code.vocabulary_id <> 'LV_GENDER' OR concept_id IS NOT NULL)
"""

CIM10_CONCEPTS = """
SELECT concept_id AS cim10_concept_id, replace(concept_code, '.', '') AS source_code
FROM concept
WHERE vocabulary_id = 'CIM10'
"""

MAPPING_EDGES = """
SELECT concept_id_1 AS origin, concept_id_2 AS mapped_concept_id,
       concept_id AS target_concept_id, domain_id AS target_domain_id,
       edge.valid_start_date, edge.valid_end_date
FROM concept_relationship AS edge
LEFT JOIN concept ON concept_id = concept_id_2 AND standard_concept = 'S'
WHERE relationship_id = 'Maps to'
"""

DIAGNOSIS_CODE_COUNTS = """
SELECT coded.diag AS source_code, count(*) AS n_rows
FROM diag AS coded
WHERE coded.diag IS NOT NULL
GROUP BY ALL
"""

DIAGNOSIS_CODE_MAP = f"""
SELECT source_code, cim10_concept_id, mapped_concept_id, target_concept_id, target_domain_id,
       CASE coalesce(target_domain_id, 'Condition')
           WHEN 'Condition' THEN 'condition' WHEN 'Procedure' THEN 'procedure' ELSE 'none'
       END AS route
FROM ({DIAGNOSIS_CODE_COUNTS})
LEFT JOIN ({CIM10_CONCEPTS}) USING (source_code)
LEFT JOIN ({MAPPING_EDGES}) ON origin = cim10_concept_id
"""

CODE_CONDITIONS = f"""
SELECT DISTINCT source_code, target_concept_id AS condition_concept_id
FROM ({DIAGNOSIS_CODE_MAP})
WHERE target_domain_id = 'Condition'
"""

DIAGNOSED_CONDITIONS = f"""
SELECT idpat, sej, condition_concept_id
FROM diag AS coded JOIN ({CODE_CONDITIONS}) ON source_code = coded.diag
"""

STAY_CONDITIONS = (
    f"SELECT DISTINCT sej, condition_concept_id FROM ({DIAGNOSED_CONDITIONS})"
)

PATIENT_CONDITIONS = f"""
SELECT DISTINCT idpat, condition_concept_id FROM ({DIAGNOSED_CONDITIONS}) WHERE idpat IS NOT NULL
"""

CODE_STATUS = f"""
WITH used (vocabulary_id, source_code) AS (
    SELECT 'LV_CIM10', coded.diag FROM diag AS coded
    UNION ALL
    SELECT 'LV_MEASUREMENT', id::TEXT FROM lab_results JOIN dict_lab_concepts ON id = concept_id
    UNION ALL
    SELECT 'LV_UNITS', unit_name FROM lab_results JOIN dict_lab_units ON id = unit_id
),
mapped AS (
    SELECT vocabulary_id, source_code, true AS found
    FROM ({LOCAL_CODE_MAP}) WHERE target_concept_id IS NOT NULL
    UNION
    SELECT 'LV_CIM10', source_code, true
    FROM ({DIAGNOSIS_CODE_MAP}) WHERE target_concept_id IS NOT NULL
)
SELECT vocabulary_id, source_code, found IS NOT NULL AS is_mapped, count(*) AS n
FROM used LEFT JOIN mapped USING (vocabulary_id, source_code)
WHERE source_code IS NOT NULL
GROUP BY ALL
"""

MAPPING_COVERAGE = f"""
SELECT vocabulary_id, count(*) AS n_codes, count(*) FILTER (is_mapped) AS n_mapped_codes,
       sum(n)::BIGINT AS n_rows, sum(if(is_mapped, n, 0))::BIGINT AS n_mapped_rows,
       n_mapped_rows / n_rows AS mapped_share
FROM ({CODE_STATUS})
GROUP BY vocabulary_id
"""

UNMAPPED_CODE_WORKLIST = f"""
SELECT vocabulary_id, source_code, n AS n_rows, row_number() OVER by_use AS priority,
       sum(n) OVER by_use / sum(n) OVER (PARTITION BY vocabulary_id) AS cumulative_share
FROM ({CODE_STATUS})
WHERE NOT is_mapped
WINDOW by_use AS (PARTITION BY vocabulary_id ORDER BY n DESC, source_code)
"""

MAPPING_VALIDATION_RESULTS = f"""
SELECT mapping.*,
       CASE
           WHEN mapping.vocabulary_id IS NULL OR mapping.source_code IS NULL
               OR target_concept_id IS NULL THEN 'incomplete'
           WHEN coalesce(expected, 'Visit') = 'Visit' THEN 'unknown_vocabulary'
           WHEN code.source_code IS NULL THEN 'unknown_code'
           WHEN concept_id IS NULL THEN 'unknown_target'
           WHEN standard_concept IS DISTINCT FROM 'S' THEN 'not_standard'
           WHEN concept.domain_id <> expected THEN 'wrong_domain'
           ELSE 'ok'
       END AS verdict
FROM (
    SELECT vocabulary_id, source_concept AS source_code, target_concept_id, count(*) AS n_rows
    FROM ({CLEAN_MAPPINGS})
    GROUP BY ALL
) AS mapping
LEFT JOIN ({LOCAL_CODES}) AS code USING (vocabulary_id, source_code)
LEFT JOIN ({LOCAL_VOCABULARIES}) USING (vocabulary_id)
LEFT JOIN concept ON concept_id = target_concept_id
"""

OUTDATED_CODE_USAGE = f"""
SELECT cim10_concept_id, mapped_concept_id AS target_concept_id, source_code, count(*) AS n_uses,
       count(stale) AS n_out_of_date, min(stale) AS first_out_of_date
FROM (
    SELECT cim10_concept_id, mapped_concept_id, source_code,
           if(start_date < valid_start_date OR start_date > valid_end_date, start_date, NULL) stale
    FROM diag AS coded
    JOIN ({STAYS}) USING (sej)
    JOIN ({CIM10_CONCEPTS}) ON source_code = coded.diag
    JOIN ({MAPPING_EDGES}) ON origin = cim10_concept_id
    WHERE start_date IS NOT NULL
)
GROUP BY ALL
HAVING n_out_of_date > 0
"""


def _build_distances_sql(relationship_id: str, edge_filter: str = "true") -> str:
    """Build a breadth-first search from every concept along valid ``relationship_id`` edges."""
    return f"""
WITH RECURSIVE reached (origin, destination, distance) USING KEY (origin, destination) AS (
    SELECT concept_id, concept_id, 0 FROM concept
    UNION ALL
    SELECT DISTINCT reached.origin, concept_id_2, reached.distance + 1
    FROM reached JOIN concept_relationship ON concept_id_1 = reached.destination
    WHERE relationship_id = '{relationship_id}' AND invalid_reason IS NULL AND {edge_filter}
      AND NOT EXISTS (
          SELECT 1 FROM recurring.reached AS seen
          WHERE seen.origin = reached.origin AND seen.destination = concept_id_2
      )
)
SELECT * FROM reached
"""


_TARGET_CONCEPT_EXISTS = "concept_id_2 IN (SELECT concept_id FROM concept)"

CONCEPT_ANCESTORS = f"""
SELECT destination AS ancestor_concept_id, origin AS descendant_concept_id,
       distance AS min_levels_of_separation
FROM ({_build_distances_sql("Is a", _TARGET_CONCEPT_EXISTS)})
"""

CURRENT_REPLACEMENTS = f"""
SELECT concept_id AS retired_concept_id,
       first(destination ORDER BY distance, destination) AS current_concept_id,
       min(distance) AS n_steps
FROM concept
LEFT JOIN (
    SELECT * FROM ({_build_distances_sql("Concept replaced by", _TARGET_CONCEPT_EXISTS)})
    WHERE destination IN (SELECT concept_id FROM concept WHERE invalid_reason IS NULL)
) ON origin = concept_id
WHERE invalid_reason IS NOT NULL
GROUP BY concept_id
"""

FALLBACK_TARGETS = f"""
WITH unmapped AS (
    SELECT *, translate(
        source_code, 'abcdefghijklmnopqrstuvwxyz. ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS tidied
    FROM ({DIAGNOSIS_CODE_COUNTS})
    WHERE source_code NOT IN (
        SELECT source_code FROM ({DIAGNOSIS_CODE_MAP}) WHERE target_concept_id IS NOT NULL
    )
),
starts AS (
    SELECT unmapped.source_code, cim10_concept_id
    FROM unmapped
    JOIN ({CIM10_CONCEPTS}) AS known
      ON known.source_code <> '' AND starts_with(tidied, known.source_code)
    QUALIFY rank() OVER (
        PARTITION BY unmapped.source_code ORDER BY length(known.source_code) DESC
    ) = 1
),
nearest AS (
    SELECT DISTINCT source_code, target_concept_id, distance AS levels_up
    FROM starts
    JOIN ({_build_distances_sql("Is a")}) AS climb ON climb.origin = cim10_concept_id
    JOIN ({MAPPING_EDGES}) AS edge ON edge.origin = destination
    WHERE target_concept_id IS NOT NULL
    QUALIFY distance = min(distance) OVER (PARTITION BY source_code)
)
SELECT source_code, target_concept_id, levels_up, n_rows
FROM unmapped LEFT JOIN nearest USING (source_code)
"""

HIERARCHY_COUNTS = f"""
SELECT ancestor_concept_id AS concept_id,
       count(DISTINCT line) FILTER (min_levels_of_separation = 0) AS n_direct_rows,
       count(DISTINCT line) AS n_rows, count(DISTINCT idpat) AS n_patients
FROM (SELECT *, row_number() OVER () AS line FROM diag WHERE idpat IS NOT NULL) AS coded
JOIN ({CODE_CONDITIONS}) ON source_code = coded.diag
JOIN ({CONCEPT_ANCESTORS}) ON descendant_concept_id = condition_concept_id
GROUP BY ancestor_concept_id
"""
