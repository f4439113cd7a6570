"""Build stays from their summary fragments (``rss``) and ward segments (``rum``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, unix_date

from careloom.functions.dates import repair_interval
from careloom.functions.ordering import first_by
from careloom.operators.joins import lookup, salted_lookup
from careloom.site import Blocklist

STAY_KEY = ["idpat", "sej"]


def is_blocked(blocklist: Blocklist) -> Column:
    """Return whether a row's (patient, stay) pair is on the blocklist.

    The pair is compared as a struct because concatenated string keys could collide.
    """
    blocked_keys = [
        struct(lit(patient_id).alias("idpat"), lit(stay_id).alias("sej"))
        for patient_id, stay_id in blocklist
    ]
    return struct(*STAY_KEY).isin(blocked_keys) if blocked_keys else lit(False)


def clean_stay_fragments(rss: DataFrame, blocklist: Blocklist) -> DataFrame:
    """Drop rows with null or blocklisted keys and add repaired ``start_date`` and ``end_date``."""
    is_valid = isnotnull("idpat") & isnotnull("sej") & ~is_blocked(blocklist)
    return rss.filter(is_valid).select(
        "*", *repair_interval("rssdentree", "rssdsortie")
    )


def date_bounds() -> tuple[Column, Column]:
    """Return aggregates for the earliest ``start_date`` and latest ``end_date``, ignoring nulls."""
    return F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")


def aggregate_stays(rss: DataFrame, blocklist: Blocklist) -> DataFrame:
    """Return one row per stay with ``idpat``, ``sej``, ``start_date`` and ``end_date``."""
    return clean_stay_fragments(rss, blocklist).groupBy(*STAY_KEY).agg(*date_bounds())


def get_dated_stays(rss: DataFrame, blocklist: Blocklist) -> DataFrame:
    """Return the stays where both dates are non-null and ``start_date <= end_date``."""
    return aggregate_stays(rss, blocklist).filter(col("start_date") <= col("end_date"))


def get_stay_patients(rss: DataFrame, blocklist: Blocklist) -> DataFrame:
    """Return the patient and dates per ``sej``; ``is_shared`` flags multi-patient stays."""
    return (
        clean_stay_fragments(rss, blocklist)
        .groupBy("sej")
        .agg(
            F.min("idpat").alias("idpat"),
            (F.min("idpat") != F.max("idpat")).alias("is_shared"),
            *date_bounds(),
        )
    )


def get_single_patient_stays(rss: DataFrame, blocklist: Blocklist) -> DataFrame:
    """Return the stays linked to exactly one patient. Only these are loaded as visits."""
    return get_stay_patients(rss, blocklist).filter(~col("is_shared")).drop("is_shared")


def summarise_stay_wards(rum: DataFrame) -> DataFrame:
    """Return each stay's initial ward, admission mode, care type and sex, and final discharge mode.

    Segments are ordered by their raw entry date within each ``sej``, with nulls last.
    """
    arrival_columns = ["um", "rummodeentree", "ummodehospitalisation", "rumsexe"]
    first_segment = first_by(struct(*arrival_columns), "rumdentree", *arrival_columns)
    entry_date_desc = [isnotnull("rumdentree"), -unix_date("rumdentree")]
    return (
        rum.dropna(subset="sej")
        .groupBy("sej")
        .agg(
            first_segment["um"].alias("um_entree"),
            first_segment["rummodeentree"].alias("mode_entree"),
            first_by("rummodesortie", *entry_date_desc, "rummodesortie").alias(
                "mode_sortie"
            ),
            first_segment["ummodehospitalisation"].alias("um_mode_hospitalisation"),
            first_segment["rumsexe"].alias("sex"),
        )
    )


def with_ward_summary(stays: DataFrame, rum: DataFrame) -> DataFrame:
    """Add the columns from :func:`summarise_stay_wards`, null for stays without segments."""
    return lookup(stays, summarise_stay_wards(rum), "sej", "left")


def get_stay_diagnoses(stays: DataFrame, rum: DataFrame, diag: DataFrame) -> DataFrame:
    """Join diagnoses to stays that have a ward segment, taking ``idpat`` from the stay."""
    return salted_lookup(
        diag.drop("idpat"), filter_stays_with_segments(stays, rum), "sej"
    )


def filter_stays_with_segments(stays: DataFrame, rum: DataFrame) -> DataFrame:
    """Keep the rows whose ``sej`` has at least one ward segment."""
    return lookup(stays, rum.select("sej").distinct(), "sej", "left_semi")


def get_principal_diagnoses(diag: DataFrame) -> DataFrame:
    """Return the ``principal_code`` for each ``sej``, using the lowest if there are several."""
    principal = diag.filter(col("rsstypediagnostic") == "DP")
    return principal.groupBy("sej").agg(F.min("diag").alias("principal_code"))
