"""Build the ``person`` table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, dayofmonth, lit, month, year

from careloom.functions.concepts import SEX_CODES, UNMAPPED, coalesce_unmapped
from careloom.operators.sequences import number_rows
from careloom.schemas import conform_to_target


def number_patients(patients: DataFrame, *, after: int = 0) -> DataFrame:
    """Assign ``person_id`` in ``idpat`` order, so that ids are deterministic."""
    return number_rows(patients, "person_id", order=["idpat"], after=after)


def get_person_keys(person: DataFrame) -> DataFrame:
    """Return the ``idpat`` to ``person_id`` mapping for stored persons."""
    return person.select(col("person_source_value").alias("idpat"), "person_id")


def build_persons(numbered_patients: DataFrame, gender_map: DataFrame) -> DataFrame:
    """Convert patients to OMOP ``person`` rows.

    A sex code with no standard target maps to concept 0 and a null source value. If a code has
    multiple targets, the lowest id is used so that the join does not duplicate ``person_id``.
    """
    # At most one row per sex code, so this is safe to broadcast.
    genders = (
        gender_map.dropna(subset="target_concept_id")
        .filter(col("source_code").isin(*SEX_CODES.values()))
        .groupBy(col("source_code").alias("gender_source_value"))
        .agg(
            F.min("source_concept_id").alias("gender_source_concept_id"),
            F.min("target_concept_id").alias("target_concept_id"),
        )
    )
    join_condition = col("sexe") == col("gender_source_value")
    persons = numbered_patients.join(
        broadcast(genders), join_condition, "left"
    ).withColumns(
        {
            "person_source_value": col("idpat"),
            "gender_concept_id": coalesce_unmapped("target_concept_id"),
            "year_of_birth": year("ddn"),
            "month_of_birth": month("ddn"),
            "day_of_birth": dayofmonth("ddn"),
            "birth_datetime": col("ddn"),
            "race_concept_id": lit(UNMAPPED),
            "ethnicity_concept_id": lit(UNMAPPED),
        }
    )
    return conform_to_target("person", persons)
