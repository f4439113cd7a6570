"""Reference DuckDB SQL for the checks and audits. Tests compare job output against these queries."""

from careloom.extracts.plain_sql import (
    BIRTH_DATES,
    STAY_FRAGMENTS,
    RESULTS_WITH_ORDERS,
    SINGLE_PATIENT_STAYS,
    STAYS,
)
from careloom.plans.plain_sql import (
    CONDITIONS,
    MEASUREMENTS,
    PERSONS,
    PROCEDURES,
    VISITS,
)
from careloom.schemas import SOURCE_SCHEMAS, TEXT
from careloom.vocabulary import plain_sql as vocabulary

KEY_VIOLATIONS = f"""
SELECT check_name, key_value, count(*) AS n_found
FROM (
    SELECT 'patient_null', idpat FROM rum WHERE idpat IS NULL
    UNION ALL SELECT 'stay_null', NULL FROM rss WHERE idpat IS NULL OR sej IS NULL
    UNION ALL SELECT 'stay_shared', sej FROM ({STAYS})
    UNION ALL SELECT 'entry_mode', code FROM dict_mode_ent
    UNION ALL SELECT 'exit_mode', code FROM dict_mode_sor
) AS keys (check_name, key_value)
GROUP BY ALL
HAVING key_value IS NULL OR n_found > 1
"""


def _dangling_keys_sql(
    table: str, column: str, parent_table: str, parent_column: str, value_type: str
) -> str:
    return f"""
SELECT '{table}', '{column}', {column}::{value_type}, count(*)
FROM {table} AS child
WHERE NOT EXISTS (SELECT 1 FROM {parent_table} AS parent WHERE parent.{parent_column} = child.{column})
GROUP BY {column}
"""


_SOURCE_CHECKS = " UNION ALL ".join(
    _dangling_keys_sql(*key.split(), "TEXT")
    for key in [
        "rum sej rss sej",
        "diag sej rss sej",
        "lab_demands sej rss sej",
        "rss sej rum sej",
        "rss idpat rum idpat",
        "rum rummodeentree dict_mode_ent code",
        "rum rummodesortie dict_mode_sor code",
        "lab_results demand_id lab_demands id",
        "lab_results concept_id dict_lab_concepts id",
        "lab_results unit_id dict_lab_units id",
    ]
)

DANGLING_SOURCE_KEYS = f"""
SELECT * FROM ({_SOURCE_CHECKS}) AS found (child_table, child_column, missing_value, n_rows)
"""

_TARGET_CHECKS = " UNION ALL ".join(
    _dangling_keys_sql(*key.split(), "BIGINT")
    for key in [
        "visit_occurrence person_id person person_id",
        "condition_occurrence person_id person person_id",
        "procedure_occurrence person_id person person_id",
        "measurement person_id person person_id",
        "condition_occurrence visit_occurrence_id visit_occurrence visit_occurrence_id",
        "procedure_occurrence visit_occurrence_id visit_occurrence visit_occurrence_id",
        "measurement visit_occurrence_id visit_occurrence visit_occurrence_id",
        "all_edges concept_id_1 all_concepts concept_id",
        "all_edges concept_id_2 all_concepts concept_id",
        "source_to_concept_map target_concept_id all_concepts concept_id",
    ]
)

DANGLING_TARGET_IDS = f"""
WITH person AS ({PERSONS}),
visit_occurrence AS ({VISITS}),
condition_occurrence AS ({CONDITIONS}),
procedure_occurrence AS ({PROCEDURES}),
measurement AS ({MEASUREMENTS}),
source_to_concept_map AS ({vocabulary.SOURCE_TO_CONCEPT_MAP}),
all_concepts AS ({vocabulary.EXTENDED_CONCEPTS}),
all_edges AS (SELECT * FROM concept_relationship UNION ALL SELECT * FROM ({vocabulary.EDGES_ADDED}))
SELECT * REPLACE (replace(child_table, 'all_edges', 'concept_relationship') AS child_table)
FROM ({_TARGET_CHECKS}) AS found (child_table, child_column, missing_id, n_rows)
"""

DIAGNOSIS_OUTCOMES = f"""
SELECT fate, count(*) AS n_source_rows,
       if(fate = 'loaded', (SELECT count(*) FROM ({CONDITIONS})), 0) AS n_conditions,
       if(fate = 'loaded', (SELECT count(*) FROM ({PROCEDURES})), 0) AS n_procedures
FROM (
    SELECT CASE
               WHEN n_owners IS NULL THEN 'no_stay'
               WHEN n_owners > 1 THEN 'shared_stay'
               WHEN sej NOT IN (SELECT sej FROM rum WHERE sej IS NOT NULL) THEN 'no_segment'
               WHEN coded.diag IS NULL THEN 'no_code'
               WHEN routes = ['none'] THEN 'other_domain'
               WHEN NOT list_contains(routes, 'procedure')
                   AND coalesce(rsstypediagnostic, '') NOT IN ('DP', 'DR', 'DAS', 'DAD')
                   THEN 'unknown_type'
               ELSE 'loaded'
           END AS fate
    FROM diag AS coded
    LEFT JOIN (SELECT sej, count(*) AS n_owners FROM ({STAYS}) GROUP BY sej) USING (sej)
    LEFT JOIN (
        SELECT source_code, list(DISTINCT route) AS routes
        FROM ({vocabulary.DIAGNOSIS_CODE_MAP})
        GROUP BY source_code
    ) ON source_code = coded.diag
)
GROUP BY fate
"""

MONTHLY_RESULT_OUTCOMES = f"""
SELECT result_month, fate, count(*) AS n_rows
FROM (
    SELECT date_trunc('month', date_result)::DATE AS result_month,
           CASE
               WHEN ordered.id IS NULL THEN 'no_order'
               WHEN test.id IS NULL THEN 'no_test'
               WHEN unit.id IS NULL THEN 'no_unit'
               WHEN visit.sej IS NULL THEN 'no_visit'
               WHEN person.idpat IS NULL THEN 'no_person'
               WHEN ordered.idpat <> visit.idpat THEN 'other_patient'
               ELSE 'linked'
           END AS fate
    FROM lab_results
    LEFT JOIN lab_demands AS ordered ON ordered.id = demand_id
    LEFT JOIN dict_lab_concepts AS test ON test.id = concept_id
    LEFT JOIN dict_lab_units AS unit ON unit.id = unit_id
    LEFT JOIN ({SINGLE_PATIENT_STAYS}) AS visit ON visit.sej = ordered.sej
    LEFT JOIN (SELECT DISTINCT idpat FROM rum) AS person ON person.idpat = visit.idpat
)
GROUP BY ALL
"""

STAY_DATE_DEFECTS = f"""
WITH fragments AS ({STAY_FRAGMENTS}),
covered AS (
    SELECT idpat, sej, count(DISTINCT covered_day) AS n_covered
    FROM (
        SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS covered_day
        FROM fragments
    )
    GROUP BY ALL
)
SELECT stays.*,
       if(start_date <= end_date, end_date - start_date + 1 - coalesce(n_covered, 0), NULL)
           AS uncovered_days
FROM (
    SELECT idpat, sej, min(start_date) AS start_date, max(end_date) AS end_date,
           count(*) AS n_fragments, count(*) FILTER (rssdentree > rssdsortie) AS n_reversed,
           count(*) FILTER (rssdentree IS NULL OR rssdsortie IS NULL) AS n_undated
    FROM fragments
    GROUP BY ALL
) AS stays
LEFT JOIN covered USING (idpat, sej)
WHERE n_reversed > 0 OR n_undated > 0 OR uncovered_days > 0
"""

DEMOGRAPHIC_CONFLICTS = """
SELECT idpat, count(DISTINCT ddn) AS n_birth_dates, count(DISTINCT rumsexe) AS n_sexes,
       min(ddn) AS earliest_birth, max(ddn) AS latest_birth,
       (min(ddn) > min(rssdentree) OR min(ddn) > min(rssdsortie)) IS TRUE AS born_after_stay
FROM (SELECT * FROM rss UNION ALL BY NAME SELECT * FROM rum)
WHERE idpat IS NOT NULL
GROUP BY idpat
HAVING n_birth_dates > 1 OR n_sexes > 1 OR born_after_stay
"""

MISDATED_RESULTS = f"""
SELECT stay.idpat, sej, count(*) AS n_results,
       count(*) FILTER (date_result::DATE < start_date) AS n_before_start,
       count(*) FILTER (date_result::DATE > end_date) AS n_after_end,
       count(*) FILTER (date_result::DATE < ddn) AS n_before_birth
FROM ({STAYS}) AS stay
JOIN ({BIRTH_DATES}) USING (idpat)
JOIN ({RESULTS_WITH_ORDERS}) USING (sej)
GROUP BY ALL
HAVING n_before_start + n_after_end + n_before_birth > 0
"""

UNIT_USAGE = """
SELECT test_id, unit_name, n_results, n_results / sum(n_results) OVER test AS share, median_value,
       row_number() OVER by_use = 1 AS is_usual,
       median_value / nullif(first_value(median_value) OVER by_use, 0) AS median_ratio
FROM (
    SELECT concept_id AS test_id, unit_name, count(*) AS n_results, median(value) AS median_value
    FROM lab_results JOIN dict_lab_units ON id = unit_id
    WHERE concept_id IS NOT NULL AND unit_name IS NOT NULL AND isfinite(value)
    GROUP BY ALL
)
WINDOW test AS (PARTITION BY test_id),
       by_use AS (PARTITION BY test_id ORDER BY n_results DESC, unit_name)
"""

MIXED_UNITS = (
    f"SELECT * FROM ({UNIT_USAGE}) QUALIFY count(*) OVER (PARTITION BY test_id) > 1"
)


def _column_profile_sql(table: str, column: str, is_text: bool) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_null, count(cell) AS n_distinct,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       {"coalesce(sum(n) FILTER (cell = ''), 0)" if is_text else "NULL"}::BIGINT AS n_empty,
       {"max(length(cell))" if is_text else "NULL"}::INT AS max_length
FROM (SELECT profiled.{column} AS cell, count(*) AS n FROM {table} AS profiled GROUP BY cell)
"""


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, field.name, field.dataType == TEXT)
    for table in ("rss", "rum", "diag", "lab_demands", "lab_results")
    for field in SOURCE_SCHEMAS[table]
)
