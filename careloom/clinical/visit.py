"""Build the ``visit_occurrence`` table and the ward segments of each visit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from careloom.extracts.stays import STAY_KEY
from careloom.functions.dates import repair_interval
from careloom.operators.joins import lookup, salted_lookup, filter_new_rows
from careloom.operators.sequences import number_rows, with_window_columns
from careloom.schemas import conform_to_target
from careloom.scratch import materialize

# Standard OMOP concepts: "Inpatient Visit" and the record type "EHR administration record".
INPATIENT_VISIT = 9201
ADMINISTRATION_RECORD = 32818

_STAY_COLUMNS = {
    "sej": "visit_source_value",
    "start_date": "visit_start_date",
    "end_date": "visit_end_date",
}
_MODE_COLUMNS = {
    "mode_entree": "admitted_from_source_value",
    "mode_sortie": "discharged_to_source_value",
}


def number_stays(stays: DataFrame, *, after: int = 0) -> DataFrame:
    """Assign ``visit_occurrence_id`` in patient and stay order, so that ids are deterministic."""
    return number_rows(stays, "visit_occurrence_id", order=STAY_KEY, after=after)


def with_person_id(numbered_stays: DataFrame, person_keys: DataFrame) -> DataFrame:
    """Add ``person_id``, leaving it null for stays with no matching person."""
    return salted_lookup(numbered_stays, person_keys, "idpat", "left")


def get_visit_keys(visit_occurrence: DataFrame) -> DataFrame:
    """Return the visit and person ids, ``sej``, ``start_date`` and ``end_date`` for fact loads."""
    stay_columns = (
        col(omop_name).alias(name) for name, omop_name in _STAY_COLUMNS.items()
    )
    return visit_occurrence.select("visit_occurrence_id", "person_id", *stay_columns)


def build_visits(stays: DataFrame) -> DataFrame:
    """Build unlinked visits from numbered stays that have a person id and ward summary."""
    visits = stays.withColumnsRenamed(_STAY_COLUMNS | _MODE_COLUMNS).withColumns(
        {
            "visit_concept_id": lit(INPATIENT_VISIT),
            "visit_type_concept_id": lit(ADMINISTRATION_RECORD),
        }
    )
    return conform_to_target("visit_occurrence", visits)


def link_preceding_visits(visits: DataFrame) -> DataFrame:
    """Link each visit to the same person's previous visit, ordered by start date and then id.

    Visits with a null ``person_id`` belong to different people, so they are left unlinked.
    """
    link_col = "preceding_visit_occurrence_id"
    linked = with_window_columns(
        visits.drop(link_col),
        per=["person_id"],
        order=["visit_start_date", "visit_occurrence_id"],
        previous={link_col: "visit_occurrence_id"},
    )
    return linked.withColumn(link_col, when(isnotnull("person_id"), col(link_col)))


def insert_visits(new_visits: DataFrame, existing: DataFrame) -> DataFrame:
    """Union new and existing visits, recomputing links only for persons with a new visit."""
    affected_ids = materialize(new_visits.select("person_id").distinct())
    to_relink = lookup(existing, affected_ids, "person_id", "left_semi").unionByName(
        new_visits
    )
    return filter_new_rows(existing, affected_ids, "person_id").unionByName(
        link_preceding_visits(to_relink)
    )


def build_visit_details(single_patient_stays: DataFrame, rum: DataFrame) -> DataFrame:
    """Number each visit's distinct ward segments chronologically and add the preceding ward."""
    sort_columns = ["start_date", "end_date", "ward", "mode_entree", "mode_sortie"]
    dates = repair_interval("rumdentree", "rumdsortie")
    segments = rum.select("sej", *dates, "um", "rummodeentree", "rummodesortie")
    segments = segments.toDF("sej", *sort_columns).distinct()
    return with_window_columns(
        lookup(segments, single_patient_stays.select(*STAY_KEY), "sej"),
        per=["sej"],
        order=sort_columns,
        running_sum={"segment_number": lit(1)},
        previous={"preceding_ward": "ward"},
    ).select(
        col("sej").alias("visit_source_value"),
        col("segment_number").cast("int"),
        col("idpat").alias("person_source_value"),
        *sort_columns,
        "preceding_ward",
    )
