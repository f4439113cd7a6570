"""Load jobs. Each takes a source and a warehouse, and publishes its tables atomically.

With ``truncate``, a job rebuilds its clinical tables and truncates their dependents; otherwise
it inserts only missing rows. Vocabularies are never truncated. Source rows with invalid keys
are quarantined or, with ``strict``, fail the job before it writes anything.
"""

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from careloom.plans import clinical_steps as steps
from careloom.plans import fact_steps
from careloom.plans.vocabulary_steps import (
    load_catalog,
    load_vocabulary_bundle,
    seed_standard_vocabularies,
)
from careloom.quality.keys import (
    quarantined_segments,
    quarantined_summaries,
    require_empty,
)
from careloom.schemas import FACT_TABLES, VOCABULARY_TABLES
from careloom.session import run_concurrently
from careloom.site import BLOCKLIST, EDITION_RELEASE_DATE, Blocklist
from careloom.sources.hospital import HospitalSource
from careloom.sources.warehouse import Draft, Release, Warehouse
from careloom.vocabulary import catalog
from careloom.vocabulary.editions import upgrade_concepts, upgrade_edges

_FACT_VOCABULARIES = {
    "condition_occurrence": catalog.DIAGNOSIS_VOCABULARIES,
    "procedure_occurrence": (catalog.DIAGNOSIS_CODES,),
    "measurement": catalog.LAB_VOCABULARIES,
}


def run_nightly_load(
    source: HospitalSource,
    warehouse: Warehouse,
    *,
    blocklist: Blocklist = BLOCKLIST,
    truncate: bool = True,
    strict: bool = False,
    run_id: str | None = None,
) -> Release:
    """Load all nine tables: vocabularies, then persons, then visits, then the facts.

    A retry after a failure reuses completed tables, provided the source files and settings are
    unchanged. This cannot be verified for a source with overridden tables; pass the same
    ``run_id`` to both attempts to resume anyway.
    """
    quarantine = {
        "quarantined_rum": quarantined_segments(source["rum"]),
        "quarantined_rss": quarantined_summaries(source["rss"], blocklist),
    }
    _check_quarantine(quarantine, strict)
    seed_standard_vocabularies(warehouse, source)
    draft = warehouse.draft(
        _compute_run_key(run_id or source.version(), blocklist, truncate)
    )
    if not draft.written:
        for table in ("person", "visit_occurrence"):
            steps.begin_load(draft, table, truncate=truncate)

    # Assigning person and visit ids needs no vocabularies, so it runs concurrently with their load.
    patients, stays, *_ = run_concurrently(
        source.spark,
        _make_resumable_step(draft, ["person"], steps.new_patients, source),
        _make_resumable_step(
            draft, ["visit_occurrence"], steps.new_stays, source, blocklist
        ),
        _make_resumable_step(draft, VOCABULARY_TABLES, load_catalog, source),
        _make_resumable_step(draft, quarantine, Draft.overwrite_all, quarantine),
    )
    if patients is not None:
        steps.load_persons(draft, patients)
    if stays is not None:
        steps.load_visits(draft, stays, steps.resolve_person_keys(draft, source))
    pending = [table for table in FACT_TABLES if table not in draft.written]
    fact_steps.load_facts(
        draft, source, steps.known_visits(draft, source, blocklist), pending
    )
    return draft.publish()


def run_vocabulary_load(
    source: HospitalSource,
    warehouse: Warehouse,
    vocabularies: Sequence[catalog.LocalVocabulary] = catalog.ALL_VOCABULARIES,
) -> Release:
    """Register catalog vocabularies with their codes and mappings."""
    seed_standard_vocabularies(warehouse, source)
    draft = warehouse.draft()
    load_catalog(draft, source, vocabularies)
    return draft.publish()


def run_registration(
    source: HospitalSource, warehouse: Warehouse, bundle: catalog.VocabularyBundle
) -> Release:
    """Register a bundle's vocabularies and codes, leaving mappings to a later vocabulary load."""
    seed_standard_vocabularies(warehouse, source, ["concept"])
    draft = warehouse.draft()
    load_vocabulary_bundle(draft, bundle)
    return draft.publish()


def run_vocabulary_upgrade(
    source: HospitalSource,
    warehouse: Warehouse,
    *,
    released: date = EDITION_RELEASE_DATE,
) -> Release:
    """Upgrade the standard vocabularies to the source's edition, preserving site-specific entries.

    Existing facts use the new mappings after :func:`run_fact_remapping` or the next full refresh.
    """
    seed_standard_vocabularies(warehouse, source)
    current = warehouse.latest()
    concepts, relationships = source.concept_graph()
    return warehouse.save(
        concept=upgrade_concepts(current.read("concept"), concepts, released),
        concept_relationship=upgrade_edges(
            current.read("concept_relationship"),
            relationships,
            current.read("source_to_concept_map"),
        ),
    )


def run_fact_remapping(
    source: HospitalSource, warehouse: Warehouse, *, blocklist: Blocklist = BLOCKLIST
) -> Release:
    """Remap the facts loaded from ``source`` using the warehouse's current vocabularies.

    A diagnosis may move to another table, map to several rows, or be removed or added. Unchanged
    facts keep their ids, and new facts get higher ids. Persons and visits are not modified.
    The job is idempotent.
    """
    draft = warehouse.draft()
    fact_steps.remap_facts(draft, source, steps.known_visits(draft, source, blocklist))
    return draft.publish()


def run_person_load(
    source: HospitalSource,
    warehouse: Warehouse,
    *,
    truncate: bool = True,
    strict: bool = False,
) -> Release:
    """Load the gender vocabulary and then the persons."""
    quarantine = {"quarantined_rum": quarantined_segments(source["rum"])}
    _check_quarantine(quarantine, strict)
    seed_standard_vocabularies(warehouse, source)
    draft = _create_load_draft("person", warehouse, truncate)
    patients, _, _ = run_concurrently(
        source.spark,
        lambda: steps.new_patients(draft, source),
        lambda: load_catalog(draft, source, [catalog.GENDER]),
        lambda: draft.overwrite_all(quarantine),
    )
    steps.load_persons(draft, patients)
    return draft.publish()


def run_visit_load(
    source: HospitalSource,
    warehouse: Warehouse,
    *,
    blocklist: Blocklist = BLOCKLIST,
    truncate: bool = True,
    strict: bool = False,
) -> Release:
    """Load the visits and link each to its person and preceding visit."""
    quarantine = {"quarantined_rss": quarantined_summaries(source["rss"], blocklist)}
    _check_quarantine(quarantine, strict)
    draft = _create_load_draft("visit_occurrence", warehouse, truncate)
    stays, person_keys, _ = run_concurrently(
        source.spark,
        lambda: steps.new_stays(draft, source, blocklist),
        lambda: steps.resolve_person_keys(draft, source),
        lambda: draft.overwrite_all(quarantine),
    )
    steps.load_visits(draft, stays, person_keys)
    return draft.publish()


def run_fact_load(
    source: HospitalSource,
    warehouse: Warehouse,
    table: str,
    *,
    blocklist: Blocklist = BLOCKLIST,
    truncate: bool = True,
) -> Release:
    """Load one of the three fact tables, after loading the vocabularies it depends on.

    Facts are joined to the existing visits. If the warehouse has none, a full refresh rebuilds
    the visit keys from the source and truncates the other fact tables if any id changes.
    """
    vocabularies = _FACT_VOCABULARIES[table]
    resolve_visit_keys = steps.refreshed_visits if truncate else steps.known_visits
    seed_standard_vocabularies(warehouse, source)
    draft = _create_load_draft(table, warehouse, truncate)
    visit_keys, _ = run_concurrently(
        source.spark,
        lambda: resolve_visit_keys(draft, source, blocklist),
        lambda: load_catalog(draft, source, vocabularies),
    )
    fact_steps.load_facts(draft, source, visit_keys, [table])
    return draft.publish()


def _create_load_draft(table: str, warehouse: Warehouse, truncate: bool) -> Draft:
    draft = warehouse.draft()
    steps.begin_load(draft, table, truncate=truncate)
    return draft


def _check_quarantine(quarantine: Mapping[str, DataFrame], strict: bool) -> None:
    if strict:
        for table, df in quarantine.items():
            require_empty(df, f"Rows that would go to {table}")


def _make_resumable_step(
    draft: Draft, tables: Iterable[str], step: Callable, *args
) -> Callable:
    """Bind ``step`` to the draft, or return a no-op if an earlier attempt wrote all ``tables``."""
    if set(tables) <= set(draft.written):
        return lambda: None
    return partial(step, draft, *args)


def _compute_run_key(
    input_version: str | None, blocklist: Blocklist, truncate: bool
) -> str | None:
    if input_version is None:
        return None
    settings = (input_version, sorted(map(tuple, blocklist)), truncate)
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:16]
