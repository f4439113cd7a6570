"""Load jobs for tables that supplement the nine nightly tables. Each returns the stored table."""

from pyspark.sql import DataFrame, SparkSession

from careloom.clinical import derived
from careloom.clinical.care_site import build_care_sites
from careloom.clinical.visit import build_visit_details
from careloom.extracts.conditions import get_conditions_by_key
from careloom.extracts.stays import (
    get_dated_stays,
    get_single_patient_stays,
    aggregate_stays,
)
from careloom.site import BLOCKLIST, Blocklist
from careloom.sources.hospital import HospitalSource
from careloom.sources.warehouse import Warehouse


def care_site_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write ``care_site``: one row per ward with a deterministic id, name and care type.

    Names come from the target's ``concept`` table, or the source's if it does not exist yet.
    """
    source = HospitalSource(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    release = warehouse.latest()
    concept = (
        release.read("concept") if "concept" in release.tables else source["concept"]
    )
    return warehouse.store("care_site", build_care_sites(source["rum"], concept))


def visit_detail_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    blocklist: Blocklist = BLOCKLIST,
) -> DataFrame:
    """Write ``visit_detail``: the ordered ward segments of each visit."""
    source = HospitalSource(spark, source_dir)
    details = build_visit_details(
        get_single_patient_stays(source["rss"], blocklist), source["rum"]
    )
    return Warehouse(spark, target_dir).store("visit_detail", details)


def observation_period_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    blocklist: Blocklist = BLOCKLIST,
) -> DataFrame:
    """Write ``observation_period``: the date range of each patient's stays and lab results."""
    source = HospitalSource(spark, source_dir)
    periods = derived.build_observation_periods(
        aggregate_stays(source["rss"], blocklist),
        source["lab_demands"],
        source["lab_results"],
    )
    return Warehouse(spark, target_dir).store("observation_period", periods)


def condition_era_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    blocklist: Blocklist = BLOCKLIST,
    max_gap_days: int = 30,
) -> DataFrame:
    """Write ``condition_era``: the periods during which a patient had a condition."""
    source = HospitalSource(spark, source_dir)
    stays = get_dated_stays(source["rss"], blocklist)
    eras = derived.build_condition_eras(
        stays, get_conditions_by_key("sej", source), max_gap_days=max_gap_days
    )
    return Warehouse(spark, target_dir).store("condition_era", eras)


def death_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    blocklist: Blocklist = BLOCKLIST,
) -> DataFrame:
    """Write ``death``: one row per deceased patient, with the cause and a count of later stays."""
    source = HospitalSource(spark, source_dir)
    deaths = derived.build_deaths(
        aggregate_stays(source["rss"], blocklist), source["rum"], source["diag"]
    )
    return Warehouse(spark, target_dir).store("death", deaths)
