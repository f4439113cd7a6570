"""The exact reports in plain DuckDB SQL. Tests hold the jobs to these."""

from careloom.extracts.plain_sql import (
    BIRTH_DATES,
    DATED_STAYS,
    RESULTS_WITH_ORDERS,
    STAY_WARDS,
    STAYS,
)
from careloom.quality.plain_sql import UNIT_USAGE
from careloom.vocabulary.plain_sql import PATIENT_CONDITIONS, STAY_CONDITIONS

IS_LOW = "(isfinite(value) AND isfinite(norm_lower) AND value < norm_lower)"
IS_HIGH = "(isfinite(value) AND isfinite(norm_upper) AND value > norm_upper)"

VALID_RESULTS_WITH_ORDERS = f"""
SELECT * FROM ({RESULTS_WITH_ORDERS})
WHERE test_id IS NOT NULL AND date_result IS NOT NULL AND isfinite(value)
"""

HOSPITAL_EPISODES = f"""
WITH marked AS (
    SELECT *, start_date - max(end_date) OVER (
        PARTITION BY idpat ORDER BY start_date, sej
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) > 1 AS opens
    FROM ({DATED_STAYS})
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY idpat ORDER BY start_date, sej) AS breaks
    FROM marked
)
SELECT idpat, (breaks + 1)::INT AS episode_number, min(start_date) AS start_date,
       max(end_date) AS end_date, count(*) AS n_stays,
       first(sej ORDER BY start_date, sej) AS first_sej
FROM numbered
GROUP BY idpat, breaks
"""

READMISSIONS = f"""
WITH stays AS ({DATED_STAYS})
SELECT stay.idpat, stay.sej, stay.end_date,
       first(later.sej ORDER BY later.start_date, later.sej) AS next_sej,
       (min(later.start_date) - stay.end_date)::INT AS days_to_next,
       (days_to_next <= 30) IS TRUE AS readmitted
FROM stays AS stay
LEFT JOIN stays AS later ON later.idpat = stay.idpat AND later.start_date > stay.end_date
GROUP BY stay.idpat, stay.sej, stay.end_date
"""

ACTIVITY_TOTALS = f"""
SELECT ['year_ward', 'year', 'ward', 'all'][grouping(start_year, ward) + 1] AS grain,
       start_year, ward, count(*) AS n_stays, count(DISTINCT idpat) AS n_patients,
       sum(nights)::BIGINT AS total_nights, median(nights) AS median_nights
FROM (
    SELECT idpat, year(start_date)::INT AS start_year, um_entree AS ward,
           end_date - start_date AS nights
    FROM ({DATED_STAYS}) LEFT JOIN ({STAY_WARDS}) USING (sej)
)
GROUP BY CUBE (start_year, ward)
HAVING n_stays > 0
"""

STAY_DOCUMENTS = f"""
SELECT stay.*, coalesce(wards, []) AS wards, coalesce(diagnoses, []) AS diagnoses,
       coalesce(n, 0) AS n_lab_results
FROM ({STAYS}) AS stay
LEFT JOIN (
    SELECT sej, list(DISTINCT um ORDER BY um) AS wards FROM rum WHERE um IS NOT NULL GROUP BY sej
) USING (sej)
LEFT JOIN (
    SELECT sej, list({{'code': code, 'kind': kind}} ORDER BY code, kind) AS diagnoses
    FROM (SELECT DISTINCT sej, coded.diag AS code, rsstypediagnostic AS kind FROM diag AS coded)
    WHERE code IS NOT NULL
    GROUP BY sej
) USING (sej)
LEFT JOIN (SELECT sej, count(*) AS n FROM ({RESULTS_WITH_ORDERS}) GROUP BY sej) USING (sej)
"""

WARD_SEGMENTS = """
SELECT DISTINCT sej, um AS ward, least(rumdentree, rumdsortie) AS start_date,
       greatest(rumdentree, rumdsortie) AS end_date
FROM rum
WHERE sej IS NOT NULL AND um IS NOT NULL AND rumdentree IS NOT NULL AND rumdsortie IS NOT NULL
"""

WARD_CENSUS = f"""
WITH present AS (
    SELECT DISTINCT ward, sej, unnest(range(start_date, end_date, INTERVAL 1 DAY))::DATE AS night
    FROM ({WARD_SEGMENTS})
)
SELECT today.ward, today.night AS census_date, count(*) AS n_stays,
       count(*) - count(yesterday.sej) AS n_arrivals
FROM present AS today
LEFT JOIN present AS yesterday
  ON yesterday.ward = today.ward AND yesterday.sej = today.sej AND yesterday.night = today.night - 1
GROUP BY ALL
"""

TRANSFER_FLOWS = f"""
SELECT from_ward, ward AS to_ward, count(*) AS n_transfers, count(DISTINCT sej) AS n_stays,
       count(*) / sum(count(*)) OVER (PARTITION BY from_ward) AS share,
       avg(nights_before) AS mean_nights_before
FROM (
    SELECT *, lag(ward) OVER in_order AS from_ward,
           lag(end_date - start_date) OVER in_order AS nights_before
    FROM ({WARD_SEGMENTS})
    WINDOW in_order AS (PARTITION BY sej ORDER BY start_date, end_date, ward)
)
WHERE from_ward <> ward
GROUP BY from_ward, ward
"""

RESULTS_BY_WARD = f"""
SELECT demand_id, test_id, date_result, sej, (
    SELECT first(ward ORDER BY start_date DESC, end_date DESC, ward)
    FROM ({WARD_SEGMENTS}) AS segment
    WHERE segment.sej = result.sej AND result_day BETWEEN start_date AND end_date
) AS ward
FROM (SELECT *, date_result::DATE AS result_day FROM ({RESULTS_WITH_ORDERS})) AS result
"""

CONDITION_PREVALENCE = f"""
WITH placed AS (
    SELECT idpat, sej, year(start_date)::INT AS stay_year,
           if(stay_year >= year(ddn), (stay_year - year(ddn)) // 10 * 10, NULL)::INT AS age_band
    FROM ({STAYS}) JOIN ({BIRTH_DATES}) USING (idpat)
    WHERE start_date IS NOT NULL
)
SELECT condition_concept_id, stay_year, age_band, count(DISTINCT idpat) AS n_patients,
       n_population, n_patients / n_population AS prevalence
FROM (
    SELECT *, count(DISTINCT idpat) OVER (PARTITION BY stay_year, age_band) AS n_population
    FROM placed
)
JOIN ({STAY_CONDITIONS}) USING (sej)
GROUP BY condition_concept_id, stay_year, age_band, n_population
"""

INCIDENT_CASES = f"""
WITH stays AS ({DATED_STAYS})
SELECT condition_concept_id, idpat, index_date,
       (index_date - min(start_date))::INT AS history_days,
       count(*) FILTER (index_date - start_date BETWEEN 1 AND 365) AS n_prior_stays,
       max(end_date) AS cohort_end_date
FROM (
    SELECT condition_concept_id, idpat, min(start_date) AS index_date
    FROM stays JOIN ({STAY_CONDITIONS}) USING (sej)
    GROUP BY ALL
)
JOIN stays USING (idpat)
GROUP BY condition_concept_id, idpat, index_date
HAVING history_days >= 365
"""

COMORBIDITY_PAIRS = f"""
WITH had AS (
    SELECT *, count(*) OVER (PARTITION BY condition_concept_id) AS n FROM ({PATIENT_CONDITIONS})
)
SELECT a.condition_concept_id AS concept_id_a, b.condition_concept_id AS concept_id_b,
       count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT idpat) FROM had) / (a.n * b.n) AS lift
FROM had AS a JOIN had AS b ON a.idpat = b.idpat AND a.condition_concept_id < b.condition_concept_id
GROUP BY a.condition_concept_id, b.condition_concept_id, a.n, b.n
HAVING n_both >= 5
"""

FREQUENT_CODE_SETS = """
WITH RECURSIVE coded AS (
    SELECT DISTINCT sej, listed.diag AS code FROM diag AS listed
    WHERE sej IS NOT NULL AND listed.diag <> ''
),
subsets AS (
    SELECT sej, [code] AS codes FROM coded
    UNION ALL
    SELECT sej, list_append(codes, code) FROM subsets JOIN coded USING (sej)
    WHERE code > codes[-1] AND len(codes) < 4
)
SELECT codes, len(codes)::INT AS n_codes, count(*) AS n_stays,
       count(*) / (SELECT count(DISTINCT sej) FROM coded) AS support
FROM subsets
WHERE len(codes) >= 2
GROUP BY codes
HAVING n_stays >= 5 AND n_stays * 1000 >= (SELECT count(DISTINCT sej) FROM coded)
"""

STAY_LAB_SUMMARIES = f"""
SELECT sej, test_id, unit_id, count(*) AS n_results, min(date_result) AS first_time,
       first(value ORDER BY date_result, value) AS first_result,
       last(value ORDER BY date_result, value) AS last_result,
       min(value) AS min_result, max(value) AS max_result,
       count(*) FILTER ({IS_LOW} OR {IS_HIGH}) AS n_abnormal
FROM ({VALID_RESULTS_WITH_ORDERS}) JOIN dict_lab_concepts ON id = test_id
WHERE sej IS NOT NULL AND unit_id IS NOT NULL
GROUP BY ALL
"""

MONTHLY_LAB_SUMMARIES = f"""
SELECT concept_id AS test_id, unit_id, date_trunc('month', date_result)::DATE AS result_month,
       count(*) AS n_results, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
       median(value) AS median_value, count(*) FILTER ({IS_LOW}) AS n_low,
       count(*) FILTER ({IS_HIGH}) AS n_high
FROM lab_results JOIN dict_lab_concepts ON id = concept_id
WHERE isfinite(value) AND date_result IS NOT NULL AND unit_id IS NOT NULL
GROUP BY ALL
"""

RECOVERED_VALUES = """
SELECT demand_id, concept_id AS test_id, date_result, verbatim,
       if(readable, coalesce(nullif(regexp_extract(verbatim, '[<>=]+'), ''), '='), NULL)
           AS operator_sign,
       if(readable, replace(trim(verbatim, '<>= '), ',', '.'), NULL)::DOUBLE AS recovered_value
FROM (
    SELECT *, regexp_full_match(verbatim, ' *([<>]=?|=)? *-?[0-9]+([.,][0-9]+)? *') AS readable
    FROM lab_results
)
WHERE value IS NULL
"""

HARMONISED_VALUES = f"""
WITH prefixes (prefix, power) AS (
    VALUES ('k', 3), ('', 0), ('d', -1), ('c', -2), ('m', -3), ('µ', -6), ('μ', -6), ('u', -6),
           ('n', -9), ('p', -12), ('f', -15)
), used AS (
    SELECT *, arg_max(unit_name, is_usual) OVER (PARTITION BY test_id) AS usual_unit,
           string_split(lower(replace(unit_name, ' ', '')), '/') AS terms
    FROM ({UNIT_USAGE})
), paired AS (
    SELECT test_id, unit_name, generate_subscripts(terms, 1) AS place, unnest(terms) AS term,
           unnest(string_split(lower(replace(usual_unit, ' ', '')), '/')) AS usual_term
    FROM used
), steps AS (
    SELECT *, if(place = 1, 1, -1) * if(term = usual_term, 0, (
        SELECT min(a.power - b.power) FROM prefixes a, prefixes b
        WHERE starts_with(term, a.prefix) AND term <> a.prefix
          AND usual_term = b.prefix || substr(term, length(a.prefix) + 1)
    )) AS step
    FROM paired
), named AS (
    SELECT test_id, unit_name, if(count(step) = count(*), pow(10, sum(step)), NULL) AS named_factor
    FROM steps GROUP BY ALL
), factors AS (
    SELECT *, pow(10, -round(log10(if(median_ratio > 0, median_ratio, NULL)))) AS nearest,
           CASE
               WHEN is_usual THEN 1
               WHEN n_results < 5 THEN NULL
               WHEN median_ratio * named_factor BETWEEN 0.75 AND 1.25 THEN named_factor
               WHEN named_factor IS NOT NULL OR regexp_matches(
                   lower(replace(unit_name || '/;' || usual_unit || '/', ' ', '')),
                   '(^|;)[kdcmµμunpf]?(g|mol|eq|osm|u|ui|iu|kat|l|s|min|pa|mmhg|%)/') THEN NULL
               WHEN median_ratio * nearest BETWEEN 0.9 AND 1.1 THEN nearest
           END AS factor
    FROM used JOIN named USING (test_id, unit_name)
)
SELECT demand_id, test_id, date_result, value, unit.unit_name, value * factor AS usual_value,
       usual_unit, factor, named_factor, median_ratio, n_results
FROM lab_results
JOIN dict_lab_units AS unit ON id = unit_id
JOIN factors ON test_id = concept_id AND factors.unit_name = unit.unit_name
WHERE isfinite(value)
"""

SHARP_CHANGES = f"""
SELECT *, value / previous_value AS ratio
FROM (
    SELECT *, lag(date_result) OVER series AS previous_time,
           lag(value) OVER series AS previous_value
    FROM (
        SELECT DISTINCT idpat, test_id, unit_id, date_result, value
        FROM ({VALID_RESULTS_WITH_ORDERS})
        WHERE idpat IS NOT NULL AND unit_id IS NOT NULL AND value > 0
    )
    WINDOW series AS (PARTITION BY idpat, test_id, unit_id ORDER BY date_result, value)
)
WHERE date_result <= previous_time + INTERVAL 48 HOUR
  AND (value >= 2 * previous_value OR previous_value >= 2 * value)
"""

ADMISSION_BASELINES = f"""
SELECT idpat, stay.sej, test_id, date_result, value, unit_id,
       (start_date - date_result::DATE)::INT AS days_before
FROM ({STAYS}) AS stay JOIN ({VALID_RESULTS_WITH_ORDERS}) USING (idpat)
WHERE days_before BETWEEN 1 AND 90
QUALIFY row_number() OVER (
    PARTITION BY idpat, stay.sej, test_id ORDER BY date_result DESC, value DESC, unit_id
) = 1
"""

IDENTITY_GROUPS = """
WITH RECURSIVE holders AS (
    SELECT * FROM (
        SELECT idpat, sej FROM rss UNION SELECT idpat, sej FROM rum
        UNION SELECT idpat, sej FROM diag UNION SELECT idpat, sej FROM lab_demands
    )
    WHERE idpat <> 'P000000001'
),
links AS (
    SELECT DISTINCT a.idpat, b.idpat AS other FROM holders AS a JOIN holders AS b USING (sej)
),
connected AS (
    SELECT * FROM links
    UNION
    SELECT connected.idpat, links.other FROM connected JOIN links ON links.idpat = connected.other
)
SELECT idpat, min(other) AS group_id, count(*) AS group_size
FROM connected
GROUP BY idpat
HAVING group_size > 1
"""
