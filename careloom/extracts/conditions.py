"""Map the diagnoses of stays and patients to standard condition concepts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from careloom.operators.joins import salted_lookup
from careloom.scratch import materialize
from careloom.sources.hospital import HospitalSource
from careloom.vocabulary.code_maps import map_codes_to_conditions


def get_conditions_by_key(key: str, source: HospitalSource) -> DataFrame:
    """Return the distinct pairs of ``key`` (``sej`` or ``idpat``) and ``condition_concept_id``.

    All diagnosis types are included.
    """
    code_map = materialize(map_codes_to_conditions(*source.concept_graph()))
    diagnoses = source["diag"].filter(isnotnull(key)).select(key, "diag")
    return (
        salted_lookup(diagnoses, code_map, "diag")
        .select(key, "condition_concept_id")
        .distinct()
    )
