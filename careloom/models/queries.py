"""Entry points that train and apply the models on a source directory."""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, size

from careloom.extracts.conditions import get_conditions_by_key
from careloom.functions.concepts import is_standard
from careloom.models import linkage, phenotypes, stay_models
from careloom.models.features import prepare_model_stays
from careloom.models.name_matching import find_best_matches
from careloom.schemas import DOUBLE, INT, TEXT, literal_table, schema_of
from careloom.site import (
    BLOCKLIST,
    PLACEHOLDER_BIRTH_DATE,
    PLACEHOLDER_PATIENT,
    Blocklist,
)
from careloom.sources import files
from careloom.sources.hospital import HospitalSource
from careloom.sources.warehouse import Warehouse
from careloom.vocabulary.catalog import LAB_TESTS
from careloom.vocabulary.mappings import clean_mappings

log = logging.getLogger(__name__)

_SCORE_FROM = date(2024, 1, 1)
_RATES = linkage.LinkageRates()
_STAY_MODELS = {
    "readmission_risk_model": stay_models.fit_readmission_risk,
    "length_of_stay_model": stay_models.fit_length_of_stay,
}


def readmission_risk_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    blocklist: Blocklist = BLOCKLIST,
    score_from: date = _SCORE_FROM,
    tolerance: float = stay_models.TOLERANCE,
    max_iterations: int = stay_models.MAX_ITERATIONS,
) -> DataFrame:
    """Train on past stays, save the model, and score readmission risk for later discharges."""
    source = HospitalSource(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    options = {
        "score_from": score_from,
        "tolerance": tolerance,
        "max_iterations": max_iterations,
    }
    return _train_and_publish(
        "readmission_risk_model", source, warehouse, blocklist, options
    )


def length_of_stay_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    blocklist: Blocklist = BLOCKLIST,
    score_from: date = _SCORE_FROM,
    tolerance: float = stay_models.TOLERANCE,
    max_iterations: int = stay_models.MAX_ITERATIONS,
) -> DataFrame:
    """Train on past stays, save the model, and predict length of stay for later admissions."""
    source = HospitalSource(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    options = {
        "score_from": score_from,
        "tolerance": tolerance,
        "max_iterations": max_iterations,
    }
    return _train_and_publish(
        "length_of_stay_model", source, warehouse, blocklist, options
    )


def patient_phenotype_clusters(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    n_clusters: int = 12,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_iterations: int = 1000,
) -> DataFrame:
    """Cluster patients by their standard conditions, and write a summary of each cluster.

    The ``phenotype_fit`` table records the iteration count and whether the fit converged.
    """
    patient_conditions = get_conditions_by_key(
        "idpat", HospitalSource(spark, source_dir)
    )
    stopping = {"tolerance": tolerance, "max_iterations": max_iterations}
    clustered, n_iterations = phenotypes.cluster_patients(
        patient_conditions, n_clusters=n_clusters, seed=seed, **stopping
    )
    fit_summary = literal_table(spark, [(n_iterations,)], schema_of(n_iterations=INT))
    Warehouse(spark, target_dir).save(
        phenotype_clusters=phenotypes.describe_clusters(clustered),
        phenotype_fit=fit_summary.withColumn(
            "converged", lit(n_iterations < max_iterations)
        ),
    )
    n_conditions = size("conditions").cast("long").alias("n_conditions")
    return clustered.select("idpat", n_conditions, "cluster_id")


def lab_mapping_suggestions(
    spark: SparkSession, source_dir: str, *, n_best: int = 5
) -> DataFrame:
    """Suggest standard measurements for each lab test by name similarity, flagging mapped tests."""
    source = HospitalSource(spark, source_dir)
    lab_tests = (
        source["dict_lab_concepts"].select("id", "concept_name").toDF("name_id", "name")
    )
    measurements = source["concept"].filter(
        is_standard() & (col("domain_id") == "Measurement")
    )
    candidates = measurements.select("concept_id", "concept_name").toDF(
        "candidate_id", "name"
    )
    mapped_tests = (
        clean_mappings(source["code_mappings"])
        .filter(col("vocabulary_id") == LAB_TESTS.vocabulary_id)
        .join(candidates, col("target_concept_id") == col("candidate_id"), "left_semi")
        .select("source_concept")
        .distinct()
    )
    join_condition = col("name_id").cast("string") == col("source_concept")
    return (
        find_best_matches(lab_tests.dropna(), candidates, n_best=n_best)
        .join(mapped_tests, join_condition, "left")
        .select(
            col("name_id").alias("test_id"),
            col("place").alias("suggestion_rank"),
            col("candidate_id").alias("candidate_concept_id"),
            "score",
            isnotnull("source_concept").alias("is_mapped"),
        )
    )


def duplicate_patient_linkage(
    spark: SparkSession,
    source_dir: str,
    *,
    rates: linkage.LinkageRates = _RATES,
    placeholder: str = PLACEHOLDER_PATIENT,
    placeholder_birth: date = PLACEHOLDER_BIRTH_DATE,
    min_probability: float = 0.0,
) -> DataFrame:
    """Return candidate pairs of patient ids with their match probability and comparison results."""
    return linkage.score_patient_pairs(
        HospitalSource(spark, source_dir),
        rates,
        placeholder=placeholder,
        placeholder_birth=placeholder_birth,
        min_probability=min_probability,
    )


def patient_merge_map(
    spark: SparkSession, source_dir: str, *, min_probability: float = 0.9
) -> DataFrame:
    """Map each likely duplicate patient id to the id it should be merged into."""
    pairs = duplicate_patient_linkage(
        spark, source_dir, min_probability=min_probability
    )
    return linkage.build_merge_map(pairs, min_probability=min_probability)


def _train_and_publish(
    name: str,
    source: HospitalSource,
    warehouse: Warehouse,
    blocklist: Blocklist,
    options: dict,
) -> DataFrame:
    """Fit and save a model, write its path and metrics to table ``name``, and return its scores."""
    path = files.join(warehouse.root, "models", f"{name}-{uuid.uuid4().hex}")
    stays = prepare_model_stays(source["rss"], blocklist)
    result = _STAY_MODELS[name](
        stays, source["rum"], source["diag"], model_path=path, **options
    )
    schema = schema_of(model_path=TEXT, **dict.fromkeys(result.quality, DOUBLE))
    warehouse.store(
        name, literal_table(source.spark, [(path, *result.quality.values())], schema)
    )
    log.info("Saved %s to %s; its quality is %s", name, path, result.quality)
    return result.scores
