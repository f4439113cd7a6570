"""Build the ``care_site`` table from wards, which the visit load reads but does not store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, min_by

from careloom.functions.ordering import first_by
from careloom.functions.text import concept_label
from careloom.operators.sequences import number_rows

WARD_VOCABULARY = "LV_WARD"
WARD_LABEL_PREFIX = "Unité "


def build_care_sites(rum: DataFrame, concept: DataFrame) -> DataFrame:
    """Build one row per ward with its id, name and most frequent care type.

    If a ward has no concept or concept name, use the label that concept registration would assign.
    """
    care_type = col("ummodehospitalisation")
    most_frequent_care_type = first_by(
        care_type, care_type.isNull(), -col("count"), care_type
    )
    wards = (
        rum.filter(isnotnull("um"))
        .groupBy("um", care_type)
        .count()
        .groupBy("um")
        .agg(most_frequent_care_type.alias("place_of_service_source_value"))
    )
    ward_names = (
        concept.filter(col("vocabulary_id") == WARD_VOCABULARY)
        .groupBy(col("concept_code").alias("um"))
        .agg(min_by("concept_name", "concept_id").alias("care_site_name"))
    )
    name = coalesce("care_site_name", concept_label(WARD_LABEL_PREFIX, "um"))
    return number_rows(
        wards.join(ward_names, "um", "left"), "care_site_id", order=["um"]
    ).select(
        "care_site_id",
        name.alias("care_site_name"),
        col("um").alias("care_site_source_value"),
        "place_of_service_source_value",
    )
