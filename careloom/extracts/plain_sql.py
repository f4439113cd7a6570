"""Reference DuckDB SQL for the extracts (default blocklist), used by tests to verify the jobs."""

STAY_FRAGMENTS = """
SELECT *,
       if(rssdentree <= rssdsortie, rssdentree, rssdsortie) AS start_date,
       if(rssdentree <= rssdsortie, rssdsortie, rssdentree) AS end_date
FROM rss
WHERE idpat IS NOT NULL AND sej IS NOT NULL
  AND NOT (idpat = 'P000000002' AND sej = 'S0000000002')
"""

STAYS = f"""
SELECT idpat, sej, min(start_date) AS start_date, max(end_date) AS end_date
FROM ({STAY_FRAGMENTS})
GROUP BY ALL
"""

DATED_STAYS = f"SELECT * FROM ({STAYS}) WHERE start_date <= end_date"

SINGLE_PATIENT_STAYS = (
    f"SELECT * FROM ({STAYS}) QUALIFY count(*) OVER (PARTITION BY sej) = 1"
)

BIRTH_DATES = (
    "SELECT idpat, min(ddn) AS ddn FROM rss WHERE idpat IS NOT NULL GROUP BY ALL"
)

_ORDER_BY_ARRIVAL = "ORDER BY rumdentree, um, rummodeentree, ummodehospitalisation"

STAY_WARDS = f"""
SELECT sej,
       first(um {_ORDER_BY_ARRIVAL}) AS um_entree,
       first(rummodeentree {_ORDER_BY_ARRIVAL}) AS mode_entree,
       first(rummodesortie ORDER BY rumdentree DESC NULLS FIRST, rummodesortie) AS mode_sortie,
       first(ummodehospitalisation {_ORDER_BY_ARRIVAL}) AS um_mode_hospitalisation
FROM rum
GROUP BY sej
"""

PATIENT_EXTRACT = f"""
SELECT idpat, (MAP {{1: 'GENDER:M', 2: 'GENDER:F', 3: 'GENDER:I'}})[sex] AS sexe, ddn
FROM (
    SELECT idpat, first(rumsexe ORDER BY least(rumdentree, rumdsortie), rumsexe) AS sex
    FROM rum
    WHERE idpat IS NOT NULL
    GROUP BY idpat
)
LEFT JOIN ({BIRTH_DATES}) USING (idpat)
"""

STAY_EXTRACT = f"""
SELECT idpat, sej, start_date AS date_debut_venue, end_date AS date_fin_venue,
       um_entree, mode_entree, mode_sortie, um_mode_hospitalisation,
       row_number() OVER (ORDER BY idpat, sej) AS row_position
FROM ({STAYS}) LEFT JOIN ({STAY_WARDS}) USING (sej)
"""

DIAGNOSIS_EXTRACT = f"""
SELECT stay.idpat, sej, start_date AS date_debut_venue, end_date AS date_fin_venue,
       coded.diag, rsstypediagnostic
FROM ({STAYS}) AS stay JOIN diag AS coded USING (sej)
WHERE sej IN (SELECT sej FROM rum)
"""

PROCEDURE_EXTRACT = f"""
SELECT idpat, sej, diag, date_debut_venue AS date_acte FROM ({DIAGNOSIS_EXTRACT})
"""

RESULTS_WITH_ORDERS = """
SELECT result.* RENAME (concept_id AS test_id), idpat, sej
FROM lab_results AS result JOIN lab_demands ON id = demand_id
"""

LAB_EXTRACT = f"""
SELECT idpat, sej, date_result::DATE AS date_result, value, unit_name, norm_lower, norm_upper,
       concept_name AS source_concept_name, verbatim, test_id::TEXT AS source_concept_code
FROM ({RESULTS_WITH_ORDERS})
JOIN dict_lab_concepts AS test ON test.id = test_id
JOIN dict_lab_units AS unit ON unit.id = unit_id
"""
