"""The derived tables in plain DuckDB SQL. Tests hold the jobs to these."""

from careloom.extracts.plain_sql import (
    DATED_STAYS,
    RESULTS_WITH_ORDERS,
    SINGLE_PATIENT_STAYS,
    STAY_WARDS,
    STAYS,
)
from careloom.vocabulary.plain_sql import STAY_CONDITIONS

CARE_SITES = """
SELECT row_number() OVER (ORDER BY um) AS care_site_id,
       coalesce((SELECT first(concept_name ORDER BY concept_id) FROM concept
                 WHERE vocabulary_id = 'LV_WARD' AND concept_code = um),
                'Unité ' || um) AS care_site_name,
       um AS care_site_source_value,
       first(kind ORDER BY n DESC, kind) FILTER (kind IS NOT NULL) AS place_of_service_source_value
FROM (SELECT um, ummodehospitalisation AS kind, count(*) AS n FROM rum GROUP BY ALL)
WHERE um IS NOT NULL
GROUP BY um
"""

VISIT_DETAILS = f"""
SELECT sej AS visit_source_value, (row_number() OVER in_order)::INT AS segment_number,
       idpat AS person_source_value, start_date, end_date, ward, mode_entree, mode_sortie,
       lag(ward) OVER in_order AS preceding_ward
FROM (
    SELECT DISTINCT sej, um AS ward, rummodeentree AS mode_entree, rummodesortie AS mode_sortie,
           if(rumdentree <= rumdsortie, rumdentree, rumdsortie) AS start_date,
           if(rumdentree <= rumdsortie, rumdsortie, rumdentree) AS end_date
    FROM rum
)
JOIN (SELECT idpat, sej FROM ({SINGLE_PATIENT_STAYS})) USING (sej)
WINDOW in_order AS (PARTITION BY sej ORDER BY start_date, end_date, ward, mode_entree, mode_sortie)
"""

OBSERVATION_PERIODS = f"""
WITH stays AS ({STAYS})
SELECT idpat, min(seen) AS period_start_date, max(seen) AS period_end_date,
       (max(seen) - min(seen) + 1)::INT AS n_days, count(DISTINCT sej) AS n_stays
FROM (
    SELECT idpat, sej, unnest([start_date, end_date]) AS seen FROM stays
    UNION ALL
    SELECT stays.idpat, sej, date_result::DATE FROM stays JOIN ({RESULTS_WITH_ORDERS}) USING (sej)
)
GROUP BY idpat
HAVING count(seen) > 0
"""

CONDITION_ERAS = f"""
WITH marked AS (
    SELECT *, start_date - max(end_date) OVER (
        PARTITION BY idpat, condition_concept_id ORDER BY start_date, sej
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) > 30 AS opens
    FROM ({DATED_STAYS}) JOIN ({STAY_CONDITIONS}) USING (sej)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY idpat, condition_concept_id ORDER BY start_date, sej
    ) AS era
    FROM marked
)
SELECT idpat, condition_concept_id, min(start_date) AS era_start_date,
       max(end_date) AS era_end_date, count(*) AS n_stays
FROM numbered
GROUP BY idpat, condition_concept_id, era
"""

DEATHS = f"""
WITH stays AS ({STAYS}),
fatal AS (
    SELECT idpat, sej, end_date AS death_date
    FROM stays JOIN ({STAY_WARDS}) USING (sej)
    WHERE mode_sortie = '9' AND end_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idpat ORDER BY end_date, sej) = 1
)
SELECT *,
       (SELECT min(coded.diag) FROM diag AS coded
        WHERE coded.sej = fatal.sej AND rsstypediagnostic = 'DP') AS cause_source_value,
       (SELECT count(*) FROM stays
        WHERE stays.idpat = fatal.idpat AND start_date > death_date) AS n_later_stays
FROM fatal
"""
