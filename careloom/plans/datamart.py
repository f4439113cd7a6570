"""Export a study cohort with pseudonymised ids, shifted dates and no source keys or free text."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, lit, make_dt_interval
from pyspark.sql.types import StructField

from careloom.functions.pseudonyms import keyed_hash, pseudonymise_id
from careloom.operators.joins import (
    broadcast_if_small,
    lookup,
    bloom_prefilter,
    salted_lookup,
    union_all,
    filter_new_rows,
)
from careloom.plans.summaries import facts_per_visit
from careloom.quality.keys import key_violations, require_empty
from careloom.schemas import CLINICAL_TABLES, DATE, DATETIME
from careloom.scratch import materialize
from careloom.session import run_concurrently
from careloom.sources.warehouse import Release, Warehouse

STUDY_KEYS = "study_keys"
MAX_SHIFT_DAYS = 365

# Maps each id column to the table it references.
_ID_COLUMN_TO_TABLE = {f"{table}_id": table for table in CLINICAL_TABLES} | {
    "preceding_visit_occurrence_id": "visit_occurrence"
}
_BIRTH_DETAIL_COLUMNS = ("month_of_birth", "day_of_birth", "birth_datetime")


def select_admission_cohort(release: Release, year: int) -> DataFrame:
    """Return the ``person_id`` of each visit that starts in ``year``."""
    visits = release.read("visit_occurrence")
    return visits.filter(F.year("visit_start_date") == year).select("person_id")


def export_study(
    release: Release,
    cohort: DataFrame,
    secret: str,
    destination: Warehouse,
    key_store: Warehouse,
) -> Release:
    """Write all clinical rows of the persons in ``cohort`` to ``destination``, de-identified.

    Ids are pseudonymised and dates are shifted back by a per-person offset. Both depend only on
    the secret and the id. Birth dates are reduced to the year, and source values are removed.
    The table linking pseudonyms to patients and stays is written to ``key_store``, which must be
    outside ``destination``. Nothing is published unless all ids are unique and all person and
    visit references resolve.
    """
    if not secret or f"{key_store.root}/".startswith(
        f"{destination.root.rstrip('/')}/"
    ):
        raise ValueError(
            "An export needs a secret, and a place for its keys outside it"
        )
    if release.root in (destination.root, key_store.root):
        raise ValueError("An export must not write to its own target")
    shift_days = keyed_hash(col("person_id"), secret, "shift") % MAX_SHIFT_DAYS + 1
    person_ids = materialize(
        cohort.select(col("person_id").cast("long")).dropna().distinct()
    )
    study_id = pseudonymise_id("person_id", secret, "person").alias("study_person_id")
    members = broadcast_if_small(person_ids).select(
        "*", study_id, shift_days.cast("int").alias("shift_days")
    )
    prefiltered = {
        t: bloom_prefilter(release.read(t), person_ids, "person_id")
        for t in CLINICAL_TABLES
    }
    cohort_tables = {
        name: salted_lookup(df, members, "person_id")
        for name, df in prefiltered.items()
    }

    draft = destination.draft()
    draft.overwrite_all(
        {
            name: df.select(
                *(
                    _deidentify_column(field, secret)
                    for field in release.read(name).schema
                )
            )
            for name, df in cohort_tables.items()
        }
    )
    _require_integrity(draft)
    key_store.store(
        STUDY_KEYS,
        _build_key_table(
            cohort_tables["person"], cohort_tables["visit_occurrence"], secret
        ),
    )
    return draft.publish()


def exported_visits(export: Release, study_keys: DataFrame) -> DataFrame:
    """Return each exported visit with its source stay id, date shift and fact counts."""
    first_measurements = (
        export.read("measurement")
        .groupBy("visit_occurrence_id")
        .agg(F.min("measurement_date").alias("first_day"))
    )
    fact_counts = facts_per_visit(export).drop("visit_source_value", "person_id")
    return (
        export.read("visit_occurrence")
        .join(fact_counts, "visit_occurrence_id")
        .join(first_measurements, "visit_occurrence_id", "left")
        .join(study_keys, col("visit_occurrence_id") == col("study_visit_id"))
        .select(
            "sej",
            col("person_id").alias("study_person_id"),
            "study_visit_id",
            col("preceding_visit_occurrence_id").alias("study_preceding_visit_id"),
            "shift_days",
            "visit_start_date",
            "visit_end_date",
            datediff("visit_end_date", "visit_start_date").alias("nights"),
            *fact_counts.drop("visit_occurrence_id").columns,
            datediff("first_day", "visit_start_date").alias("first_measurement_day"),
        )
    )


def _deidentify_column(field: StructField, secret: str) -> Column:
    name, value = field.name, col(field.name)
    if name == "person_id":
        value = col("study_person_id")
    elif name in _ID_COLUMN_TO_TABLE:
        value = pseudonymise_id(name, secret, _ID_COLUMN_TO_TABLE[name])
    elif name in _BIRTH_DETAIL_COLUMNS or name.endswith("_source_value"):
        value = lit(None).cast(field.dataType)
    elif field.dataType == DATE:
        value = date_sub(name, "shift_days")
    elif field.dataType == DATETIME:
        value -= make_dt_interval("shift_days")
    return value.alias(name)


def _build_key_table(persons: DataFrame, visits: DataFrame, secret: str) -> DataFrame:
    """Build the pseudonym mapping: one row per stay, plus one per patient with no stays."""
    stays = visits.select("person_id", "visit_occurrence_id", "visit_source_value")
    without_stays = filter_new_rows(
        persons, stays.select("person_id").distinct(), "person_id"
    )
    person_stays = lookup(stays, persons, "person_id").unionByName(
        without_stays, allowMissingColumns=True
    )
    return person_stays.select(
        col("person_source_value").alias("idpat"),
        col("visit_source_value").alias("sej"),
        "study_person_id",
        pseudonymise_id("visit_occurrence_id", secret, "visit_occurrence").alias(
            "study_visit_id"
        ),
        "shift_days",
    )


def _require_integrity(export: Release) -> None:
    tables = {name: export.read(name) for name in CLINICAL_TABLES}
    violations = {
        f"Repeated {name} ids": key_violations(tables[name], f"{name}_id")
        for name in tables
    }
    for parent in ("person", "visit_occurrence"):
        foreign_keys = union_all(
            df.select(col(column).alias(f"{parent}_id"))
            for df in tables.values()
            for column in df.columns
            if _ID_COLUMN_TO_TABLE.get(column) == parent
        )
        orphans = filter_new_rows(
            foreign_keys.dropna().distinct(), tables[parent], f"{parent}_id"
        )
        violations[f"References to no exported {parent}"] = orphans
    checks = (partial(require_empty, df, message) for message, df in violations.items())
    run_concurrently(export.spark, *checks)
