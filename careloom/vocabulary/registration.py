"""Build the ``concept`` and ``vocabulary`` rows needed to register vocabularies.

Registration is append-only: an existing code keeps its id and label.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, struct

from careloom.functions.concepts import LOCAL_ID_FLOOR, validity_period
from careloom.functions.ordering import first_by
from careloom.operators.sequences import number_rows
from careloom.schemas import conform_to_target
from careloom.vocabulary.catalog import VocabularyBundle

# OMOP attributes of the metadata concept representing a vocabulary. "None" is a string, not null.
METADATA_VOCABULARY = "None"
METADATA_DOMAIN = "Metadata"
METADATA_CLASS = "Vocabulary"

_CONCEPT_KEY = ["vocabulary_id", "concept_code"]


def build_new_concepts(
    bundle: VocabularyBundle, concept: DataFrame, max_id: int
) -> DataFrame:
    """Build a concept for each vocabulary and code in ``bundle`` that is not yet in ``concept``.

    Ids are assigned after ``max_id``, within the local range, ordered by batch and then code. One
    id is skipped before each batch that adds concepts. All batches are numbered in a single sort.
    """
    attribute_cols = ["batch", "concept_name", "domain_id", "concept_class_id"]
    new_concepts = (
        _build_candidate_concepts(bundle)
        .dropna(subset=_CONCEPT_KEY)
        .groupBy(*_CONCEPT_KEY)
        .agg(first_by(struct(*attribute_cols), *attribute_cols).alias("traits"))
        .join(concept, _CONCEPT_KEY, "left_anti")
        .select(*_CONCEPT_KEY, "traits.*")
    )
    numbered = number_rows(
        new_concepts,
        "concept_id",
        order=["batch", "concept_code", "vocabulary_id"],
        after=max(max_id, LOCAL_ID_FLOOR - 1),
    )
    (batches,) = numbered.agg(collect_set("batch")).first()
    id_offset = sum((col("batch") >= batch).cast("int") for batch in sorted(batches))
    derived_cols = {"concept_id": col("concept_id") + id_offset, **validity_period()}
    return conform_to_target("concept", numbered.withColumns(derived_cols))


def build_new_vocabulary_rows(
    bundle: VocabularyBundle, concept: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Build a row for each unregistered vocabulary, referencing its metadata concept."""
    metadata_concepts = concept.filter(
        col("vocabulary_id") == METADATA_VOCABULARY
    ).select(
        col("concept_code").alias("vocabulary_id"),
        col("concept_id").alias("vocabulary_concept_id"),
    )
    attribute_cols = [
        "vocabulary_concept_id",
        "vocabulary_name",
        "vocabulary_reference",
        "vocabulary_version",
    ]
    new_vocabularies = (
        bundle.descriptors.join(vocabulary, "vocabulary_id", "left_anti")
        .join(metadata_concepts, "vocabulary_id")
        .groupBy("vocabulary_id")
        .agg(first_by(struct(*attribute_cols), *attribute_cols).alias("traits"))
    )
    return conform_to_target(
        "vocabulary", new_vocabularies.select("vocabulary_id", "traits.*")
    )


def _build_candidate_concepts(bundle: VocabularyBundle) -> DataFrame:
    vocabularies = bundle.descriptors.select(
        col("vocabulary_id").alias("concept_code"),
        col("vocabulary_name").alias("concept_name"),
        lit(METADATA_VOCABULARY).alias("vocabulary_id"),
        lit(METADATA_DOMAIN).alias("domain_id"),
        lit(METADATA_CLASS).alias("concept_class_id"),
        "batch",
    )
    column_renames = {"source_code": "concept_code", "source_label": "concept_name"}
    return vocabularies.unionByName(bundle.codes.withColumnsRenamed(column_renames))
