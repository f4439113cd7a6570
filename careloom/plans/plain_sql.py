"""Reference DuckDB SQL for the clinical loads. Tests compare job output against these queries.

Fact queries omit surrogate ids, which are assigned in nondeterministic order.
"""

from careloom.extracts.plain_sql import (
    LAB_EXTRACT,
    PATIENT_EXTRACT,
    SINGLE_PATIENT_STAYS,
    STAY_WARDS,
)
from careloom.vocabulary import plain_sql as vocabulary


def _local_concept_id_sql(
    concepts_added: str, vocabulary_id: str, code_column: str
) -> str:
    return f"""(
    SELECT min(concept_id)
    FROM (SELECT * FROM concept UNION ALL SELECT * FROM ({concepts_added})) AS registered
    WHERE registered.vocabulary_id = '{vocabulary_id}' AND concept_code = {code_column}
)"""


def _code_map_sql(vocabulary_id: str) -> str:
    return f"SELECT * FROM ({vocabulary.LOCAL_CODE_MAP}) WHERE vocabulary_id = '{vocabulary_id}'"


PERSONS = f"""
SELECT row_number() OVER (ORDER BY idpat) AS person_id, coalesce(gender, 0) AS gender_concept_id,
       year(ddn)::INT AS year_of_birth, month(ddn)::INT AS month_of_birth,
       day(ddn)::INT AS day_of_birth, ddn::TIMESTAMP AS birth_datetime,
       0::BIGINT AS race_concept_id, 0::BIGINT AS ethnicity_concept_id,
       NULL::BIGINT AS location_id, NULL::BIGINT AS provider_id, NULL::BIGINT AS care_site_id,
       idpat AS person_source_value, source_code AS gender_source_value,
       {_local_concept_id_sql(vocabulary.GENDER_CONCEPTS_ADDED, "LV_GENDER", "mapped.source_code")}
           AS gender_source_concept_id,
       NULL::TEXT AS race_source_value, NULL::BIGINT AS race_source_concept_id,
       NULL::TEXT AS ethnicity_source_value, NULL::BIGINT AS ethnicity_source_concept_id
FROM ({PATIENT_EXTRACT})
LEFT JOIN (
    SELECT source_code, min(target_concept_id) AS gender FROM ({_code_map_sql("LV_GENDER")}) GROUP BY ALL
) AS mapped ON source_code = sexe
"""

VISIT_KEYS = f"""
SELECT *, row_number() OVER (ORDER BY idpat, sej) AS visit_occurrence_id
FROM ({SINGLE_PATIENT_STAYS})
LEFT JOIN (
    SELECT idpat, rank() OVER (ORDER BY idpat) AS person_id FROM ({PATIENT_EXTRACT})
) USING (idpat)
"""

VISITS = f"""
SELECT visit_occurrence_id, person_id, 9201::BIGINT AS visit_concept_id,
       start_date AS visit_start_date, NULL::TIMESTAMP AS visit_start_datetime,
       end_date AS visit_end_date, NULL::TIMESTAMP AS visit_end_datetime,
       32818::BIGINT AS visit_type_concept_id, NULL::BIGINT AS provider_id,
       NULL::BIGINT AS care_site_id, sej AS visit_source_value,
       NULL::BIGINT AS visit_source_concept_id, NULL::BIGINT AS admitted_from_concept_id,
       mode_entree AS admitted_from_source_value, NULL::BIGINT AS discharged_to_concept_id,
       mode_sortie AS discharged_to_source_value,
       if(person_id IS NULL, NULL, lag(visit_occurrence_id) OVER timeline)
           AS preceding_visit_occurrence_id
FROM ({VISIT_KEYS}) LEFT JOIN ({STAY_WARDS}) USING (sej)
WINDOW timeline AS (PARTITION BY person_id ORDER BY start_date, visit_occurrence_id)
"""

_ROUTED_DIAGNOSES = f"""
SELECT person_id, visit_occurrence_id, start_date, end_date, rsstypediagnostic, mapped.*
FROM diag AS coded
JOIN ({VISIT_KEYS}) USING (sej)
JOIN ({vocabulary.DIAGNOSIS_CODE_MAP}) AS mapped ON source_code = coded.diag
WHERE sej IN (SELECT sej FROM rum)
"""

CONDITIONS = f"""
SELECT person_id, coalesce(routed.target_concept_id, 0) AS condition_concept_id,
       start_date AS condition_start_date, end_date AS condition_end_date,
       32810::BIGINT AS condition_type_concept_id,
       status.target_concept_id AS condition_status_concept_id, NULL::BIGINT AS provider_id,
       visit_occurrence_id, NULL::BIGINT AS visit_detail_id,
       routed.source_code AS condition_source_value,
       {_local_concept_id_sql(vocabulary.DIAGNOSIS_CONCEPTS_ADDED, "LV_CIM10", "routed.source_code")}
           AS condition_source_concept_id,
       rsstypediagnostic AS condition_status_source_value
FROM ({_ROUTED_DIAGNOSES}) AS routed
JOIN ({_code_map_sql("LV_DIAGNOSTIC_TYPE")}) AS status ON status.source_code = rsstypediagnostic
WHERE route = 'condition'
"""

PROCEDURES = f"""
SELECT person_id, target_concept_id AS procedure_concept_id, start_date AS procedure_date,
       32810::BIGINT AS procedure_type_concept_id, visit_occurrence_id,
       NULL::BIGINT AS visit_detail_id, source_code AS procedure_source_value,
       {_local_concept_id_sql(vocabulary.DIAGNOSIS_CODE_CONCEPTS_ADDED, "LV_CIM10", "routed.source_code")}
           AS procedure_source_concept_id
FROM ({_ROUTED_DIAGNOSES}) AS routed
WHERE route = 'procedure'
"""

MEASUREMENTS = f"""
SELECT person_id, coalesce(test.target_concept_id, 0) AS measurement_concept_id,
       date_result AS measurement_date, 32810::BIGINT AS measurement_type_concept_id,
       value AS value_as_number, coalesce(unit.target_concept_id, 0) AS unit_concept_id,
       norm_lower AS range_low, norm_upper AS range_high, visit_occurrence_id,
       source_concept_name AS measurement_source_value,
       {_local_concept_id_sql(vocabulary.LAB_CONCEPTS_ADDED, "LV_MEASUREMENT", "test.source_code")}
           AS measurement_source_concept_id,
       unit_name AS unit_source_value,
       {_local_concept_id_sql(vocabulary.LAB_CONCEPTS_ADDED, "LV_UNITS", "unit.source_code")}
           AS unit_source_concept_id,
       verbatim AS value_source_value
FROM ({LAB_EXTRACT})
LEFT JOIN ({VISIT_KEYS}) USING (sej)
LEFT JOIN ({_code_map_sql("LV_MEASUREMENT")}) AS test ON test.source_code = source_concept_code
LEFT JOIN ({_code_map_sql("LV_UNITS")}) AS unit ON unit.source_code = unit_name
"""


def _clinical_totals_sql(table: str, rows_sql: str, concept_column: str) -> str:
    return f"""
SELECT '{table}', count(*), count(*), count(DISTINCT person_id), count(*) FILTER ({concept_column} = 0)
FROM ({rows_sql})
"""


def _vocabulary_totals_sql(
    table: str, added_sql: str, *, is_seeded: bool = False
) -> str:
    seed_count_sql = f"SELECT count(*) FROM {table}" if is_seeded else "0"
    return f"SELECT '{table}', count(*) + ({seed_count_sql}), count(*), NULL, NULL FROM ({added_sql})"


_TOTALS = " UNION ALL ".join(
    [
        _vocabulary_totals_sql("vocabulary", vocabulary.LOCAL_VOCABULARIES),
        _vocabulary_totals_sql(
            "concept", vocabulary.ALL_CONCEPTS_ADDED, is_seeded=True
        ),
        _vocabulary_totals_sql(
            "concept_relationship", vocabulary.EDGES_ADDED, is_seeded=True
        ),
        _vocabulary_totals_sql(
            "source_to_concept_map", vocabulary.SOURCE_TO_CONCEPT_MAP
        ),
        _clinical_totals_sql("person", PERSONS, "gender_concept_id"),
        _clinical_totals_sql("visit_occurrence", VISITS, "visit_concept_id"),
        _clinical_totals_sql(
            "condition_occurrence", CONDITIONS, "condition_concept_id"
        ),
        _clinical_totals_sql(
            "procedure_occurrence", PROCEDURES, "procedure_concept_id"
        ),
        _clinical_totals_sql("measurement", MEASUREMENTS, "measurement_concept_id"),
    ]
)

TABLE_SUMMARY = f"""
SELECT * FROM ({_TOTALS}) AS totals (table_name, n_rows, n_added, n_persons, n_unmapped)
"""
