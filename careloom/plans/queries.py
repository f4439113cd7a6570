"""Entry points that run the load jobs on a source directory and read back their output.

``target_dir`` is the warehouse path; if omitted, a job creates a new warehouse in the session's
shared directory. See :mod:`careloom.plans.jobs` for ``truncate`` and ``strict``.
"""

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from careloom.plans import datamart, jobs
from careloom.plans.vocabulary_steps import (
    load_vocabulary_bundle,
    seed_standard_vocabularies,
)
from careloom.site import BLOCKLIST, EDITION_RELEASE_DATE, Blocklist
from careloom.sources.hospital import HospitalSource
from careloom.sources.warehouse import Release, Warehouse
from careloom.vocabulary import catalog
from careloom.vocabulary.editions import diff_concepts, diff_edges
from careloom.vocabulary.mappings import clean_mappings

_WARD_QUERIES = f"file:{Path(__file__).resolve().parent}/ward_vocabulary"
_TRIAL_SECRET = "trial"


def person_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    truncate: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Write one person per patient, with a deterministic id, mapped sex and birth date."""
    source, warehouse = _open_source_and_warehouse(spark, source_dir, target_dir)
    return jobs.run_person_load(
        source, warehouse, truncate=truncate, strict=strict
    ).read("person")


def visit_occurrence_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    blocklist: Blocklist = BLOCKLIST,
    truncate: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Write one visit per stay, with a deterministic id, its person and the preceding visit."""
    release = jobs.run_visit_load(
        *_open_source_and_warehouse(spark, source_dir, target_dir),
        blocklist=blocklist,
        truncate=truncate,
        strict=strict,
    )
    return release.read("visit_occurrence")


def condition_occurrence_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    blocklist: Blocklist = BLOCKLIST,
    truncate: bool = True,
) -> DataFrame:
    """Write the diagnoses that map to a standard condition or are unmapped, with their visit."""
    return _load_fact_table(
        spark, source_dir, target_dir, "condition_occurrence", blocklist, truncate
    )


def procedure_occurrence_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    blocklist: Blocklist = BLOCKLIST,
    truncate: bool = True,
) -> DataFrame:
    """Write the diagnosis codes that map to a standard procedure, with their visit."""
    return _load_fact_table(
        spark, source_dir, target_dir, "procedure_occurrence", blocklist, truncate
    )


def measurement_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    blocklist: Blocklist = BLOCKLIST,
    truncate: bool = True,
) -> DataFrame:
    """Write each lab result with its standard test and unit, and its visit if it has one."""
    return _load_fact_table(
        spark, source_dir, target_dir, "measurement", blocklist, truncate
    )


def gender_vocabulary_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Register the sex codes and their mappings, and return the concepts added."""
    source, warehouse = _open_source_and_warehouse(spark, source_dir, target_dir)
    return jobs.run_vocabulary_load(source, warehouse, [catalog.GENDER]).read_written(
        "concept"
    )


def visit_mode_vocabulary_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Register the admission and discharge modes, and return the concepts added."""
    source, warehouse = _open_source_and_warehouse(spark, source_dir, target_dir)
    bundle = catalog.build_catalog_bundle(source, catalog.VISIT_VOCABULARIES)
    return jobs.run_registration(source, warehouse, bundle).read_written("concept")


def diagnosis_vocabulary_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Register the diagnosis types and every code in use, and return the concepts added."""
    source, warehouse = _open_source_and_warehouse(spark, source_dir, target_dir)
    release = jobs.run_vocabulary_load(
        source, warehouse, catalog.DIAGNOSIS_VOCABULARIES
    )
    return release.read_written("concept")


def lab_vocabulary_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Register the lab tests and units with their mappings, and return the concepts added."""
    source, warehouse = _open_source_and_warehouse(spark, source_dir, target_dir)
    release = jobs.run_vocabulary_load(source, warehouse, catalog.LAB_VOCABULARIES)
    return release.read_written("concept")


def source_to_concept_map_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Resolve mappings to concept ids and append new pairs, leaving relationships unchanged."""
    source, warehouse = _open_source_and_warehouse(spark, source_dir, target_dir)
    seed_standard_vocabularies(warehouse, source, ["concept"])
    draft = warehouse.draft()
    bundle = catalog.build_catalog_bundle(source, catalog.ALL_VOCABULARIES)
    load_vocabulary_bundle(
        draft,
        bundle,
        clean_mappings(source["code_mappings"]),
        ["source_to_concept_map"],
    )
    return draft.publish().read("source_to_concept_map")


def concept_relationship_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write a forward and a reverse edge for each mapping, and return the edges added."""
    release = jobs.run_vocabulary_load(
        *_open_source_and_warehouse(spark, source_dir, target_dir)
    )
    return release.read_written("concept_relationship")


def standard_vocabulary_upgrade(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    released: date = EDITION_RELEASE_DATE,
) -> DataFrame:
    """Load all vocabularies and mappings, upgrade to the next edition, and return the diff.

    A row with a ``relationship_id`` is the edge from ``concept_id`` to ``related_concept_id``.
    """
    source, warehouse = _open_source_and_warehouse(spark, source_dir, target_dir)
    before = jobs.run_vocabulary_load(source.with_extra_mappings(), warehouse)
    after = jobs.run_vocabulary_upgrade(
        source.next_edition(), warehouse, released=released
    )
    concepts = diff_concepts(before.read("concept"), after.read("concept"))
    edges = diff_edges(
        before.read("concept_relationship"), after.read("concept_relationship")
    )
    edges = edges.toDF("concept_id", "related_concept_id", "relationship_id", "change")
    return concepts.unionByName(edges, allowMissingColumns=True)


def study_datamart_export(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    year: int = 2023,
    secret: str = _TRIAL_SECRET,
    export_dir: str | None = None,
    keys_dir: str | None = None,
) -> DataFrame:
    """Export de-identified data for patients admitted in ``year`` and return the exported visits.

    An empty target is loaded first. The default secret is for dry runs without an ``export_dir``.
    """
    if export_dir is not None and secret == _TRIAL_SECRET:
        raise ValueError("An export that is to be handed out needs a secret of its own")
    target = _ensure_loaded(
        *_open_source_and_warehouse(spark, source_dir, target_dir), BLOCKLIST
    )
    destination = Warehouse(spark, export_dir)
    key_store = Warehouse(spark, keys_dir)
    cohort = datamart.select_admission_cohort(target, year)
    export = datamart.export_study(target, cohort, secret, destination, key_store)
    return datamart.exported_visits(export, key_store.read(datamart.STUDY_KEYS))


def _ensure_loaded(
    source: HospitalSource, warehouse: Warehouse, blocklist: Blocklist
) -> Release:
    if "person" in (latest_release := warehouse.latest()).tables:
        return latest_release
    return jobs.run_nightly_load(source, warehouse, blocklist=blocklist)


def _open_source_and_warehouse(
    spark: SparkSession, source_dir: str, target_dir: str | None
) -> tuple[HospitalSource, Warehouse]:
    return HospitalSource(spark, source_dir), Warehouse(spark, target_dir)


def _load_fact_table(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None,
    table: str,
    blocklist: Blocklist,
    truncate: bool,
) -> DataFrame:
    source, warehouse = _open_source_and_warehouse(spark, source_dir, target_dir)
    release = jobs.run_fact_load(
        source, warehouse, table, blocklist=blocklist, truncate=truncate
    )
    return release.read(table)
