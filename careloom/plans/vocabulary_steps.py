"""Idempotent steps that append to the four vocabulary tables."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from careloom.scratch import checkpoint
from careloom.session import run_concurrently
from careloom.sources.hospital import HospitalSource
from careloom.sources.warehouse import Draft, Warehouse
from careloom.vocabulary.catalog import (
    ALL_VOCABULARIES,
    LocalVocabulary,
    VocabularyBundle,
    build_catalog_bundle,
)
from careloom.vocabulary.mappings import (
    clean_mappings,
    new_edges,
    new_map_rows,
    resolve_mappings,
)
from careloom.vocabulary.registration import (
    build_new_concepts,
    build_new_vocabulary_rows,
)

log = logging.getLogger(__name__)

_MAPPING_ROW_BUILDERS = {
    "source_to_concept_map": new_map_rows,
    "concept_relationship": new_edges,
}


def seed_standard_vocabularies(
    warehouse: Warehouse,
    source: HospitalSource,
    tables: Sequence[str] = ("concept", "concept_relationship"),
) -> None:
    """Seed a new warehouse with the standard vocabularies that every load maps to."""
    existing_tables = warehouse.latest().tables
    missing = {table: source[table] for table in tables if table not in existing_tables}
    if missing:
        warehouse.save(**missing)


def load_catalog(
    draft: Draft,
    source: HospitalSource,
    vocabularies: Sequence[LocalVocabulary] = ALL_VOCABULARIES,
) -> None:
    """Register catalog vocabularies with their mappings.

    A full catalog load includes all mappings, even those for a site's custom vocabularies.
    """
    mapped_vocabulary_ids = [
        entry.vocabulary_id for entry in vocabularies if entry.target_domain_id
    ]
    mappings = (
        clean_mappings(source["code_mappings"]) if mapped_vocabulary_ids else None
    )
    if mapped_vocabulary_ids and set(vocabularies) != set(ALL_VOCABULARIES):
        mappings = mappings.filter(col("vocabulary_id").isin(mapped_vocabulary_ids))
    load_vocabulary_bundle(draft, build_catalog_bundle(source, vocabularies), mappings)


def load_vocabulary_bundle(
    draft: Draft,
    bundle: VocabularyBundle,
    mappings: DataFrame | None = None,
    mapping_tables: Sequence[str] = tuple(_MAPPING_ROW_BUILDERS),
) -> None:
    """Register the bundle's vocabularies and codes, and load cleaned ``mappings`` if given."""
    existing_concepts = draft.read("concept")
    new_concepts = build_new_concepts(
        bundle, existing_concepts, draft.describe("concept").highest_id
    )
    concept = existing_concepts.unionByName(new_concepts)
    vocabularies = build_new_vocabulary_rows(bundle, concept, draft.read("vocabulary"))
    writes = [
        partial(draft.append, "concept", new_concepts),
        partial(draft.append, "vocabulary", vocabularies),
    ]
    if mappings is not None:
        writes.append(partial(_load_mappings, draft, mappings, concept, mapping_tables))
    run_concurrently(draft.spark, *writes)


def _load_mappings(
    draft: Draft, mappings: DataFrame, concept: DataFrame, tables: Sequence[str]
) -> None:
    resolved = checkpoint(resolve_mappings(mappings, concept))
    if resolved.isEmpty():
        log.warning(
            "No mapping names a registered code and a target, so none was loaded"
        )

    def append_new_rows(table: str) -> None:
        draft.append(table, _MAPPING_ROW_BUILDERS[table](resolved, draft.read(table)))

    run_concurrently(
        draft.spark, *(partial(append_new_rows, table) for table in tables)
    )
