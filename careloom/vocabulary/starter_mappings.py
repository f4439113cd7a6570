"""Mappings to the published OMOP vocabularies, for a site that has no mapping files yet."""

from pyspark.sql import DataFrame, SparkSession

from careloom.schemas import SOURCE_SCHEMAS, literal_table

# Standard concept id for each local code, grouped by (local, standard) vocabulary. Lab tests are
# keyed by their id in ``dict_lab_concepts``, so check those against the site's own dictionary.
_TARGETS = {
    ("LV_GENDER", "Gender"): {"GENDER:M": 8507, "GENDER:F": 8532},
    ("LV_DIAGNOSTIC_TYPE", "Condition Status"): {
        "DP": 32902,
        "DR": 32902,
        "DAS": 32908,
        "DAD": 32908,
    },
    ("LV_MEASUREMENT", "LOINC"): {
        "1": 3034204,
        "2": 3042469,
        "3": 3016723,
        "4": 3020460,
        "5": 46236952,
        "6": 3000905,
        "7": 3007461,
        "8": 3017732,
        "9": 3019198,
        "10": 3013115,
        "11": 3001604,
        "12": 3000963,
        "13": 3023314,
        "14": 3004410,
        "15": 3020416,
        "16": 3024731,
        "17": 3013721,
        "18": 3006923,
        "19": 3026910,
        "20": 3035995,
        "21": 3024128,
        "22": 3005772,
        "23": 40766287,
        "24": 3033658,
    },
    ("LV_UNITS", "UCUM"): {
        "U/L": 8645,
        "s": 8555,
        "10^12/L": 8734,
        "10^9/L": 9444,
        "ng/mL": 8842,
        "mL/min/1.73m2": 720870,
        "g/dL": 8713,
        "mg/L": 8751,
        "µmol/L": 8749,
        "mmol/L": 8753,
        "%": 8554,
        "fL": 8583,
    },
}


def build_starter_mappings(spark: SparkSession) -> DataFrame:
    """Return the starter mappings as a DataFrame with the ``code_mappings`` schema."""
    records = [
        (code, local_vocabulary, concept_id, standard_vocabulary)
        for (local_vocabulary, standard_vocabulary), targets in _TARGETS.items()
        for code, concept_id in targets.items()
    ]
    return literal_table(spark, records, SOURCE_SCHEMAS["code_mappings"])
