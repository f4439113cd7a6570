"""Patient grouping and sampling for manual record review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    lit,
    pmod,
    xxhash64,
    year,
)

from careloom.functions.dates import floor_to_tens
from careloom.operators.graphs import connected_components, links_within_groups
from careloom.operators.joins import lookup, union_all
from careloom.operators.sequences import with_window_columns

_SAMPLING_HASH_RANGE = 1 << 20


def get_patient_stay_pairs(*tables: DataFrame, placeholder: str) -> DataFrame:
    """Return distinct ``(idpat, sej)`` pairs across tables, excluding the placeholder patient."""
    pairs = union_all(table.select("idpat", "sej") for table in tables)
    return pairs.filter((col("idpat") != placeholder) & isnotnull("sej")).distinct()


def find_identity_groups(patient_stays: DataFrame) -> DataFrame:
    """Group patient IDs that are linked, directly or transitively, by shared stays."""
    components = connected_components(
        links_within_groups(patient_stays, "sej", "idpat")
    )
    return lookup(
        components, components.groupBy("component").count(), "component"
    ).select(
        col("node").alias("idpat"),
        col("component").alias("group_id"),
        col("count").alias("group_size"),
    )


def stratified_sample(birth_dates: DataFrame, *, share: float, seed: int) -> DataFrame:
    """Return all patients, with ``is_sampled`` set for ``share`` of each ``birth_decade``.

    Patients are ranked by a seeded hash. Each decade's sample size is rounded stochastically (up
    with probability equal to its fractional part), so all patients are equally likely to be sampled.
    """
    ranked = with_window_columns(
        birth_dates.select("idpat", floor_to_tens(year("ddn")).alias("birth_decade")),
        per=["birth_decade"],
        order=[xxhash64(lit(seed), "idpat"), "idpat"],
        running_sum={"turn": lit(1)},
        total={"n_patients": lit(1)},
    )
    stratum_hash = pmod(xxhash64(lit(seed), "birth_decade"), lit(_SAMPLING_HASH_RANGE))
    sample_size = floor(
        col("n_patients") * share + (stratum_hash + 0.5) / _SAMPLING_HASH_RANGE
    )
    return ranked.select(
        "idpat", "birth_decade", (col("turn") <= sample_size).alias("is_sampled")
    )


def count_records_per_patient(*tables: DataFrame) -> DataFrame:
    """Count the records per ``idpat`` across all tables as ``n_records``."""
    records = union_all(table.select("idpat") for table in tables)
    return records.groupBy("idpat").agg(count("*").alias("n_records"))
