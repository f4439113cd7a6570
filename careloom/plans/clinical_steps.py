"""Steps that load persons and visits into a draft and provide their keys to the fact loads.

Each step inserts only the rows missing from its table. A full refresh runs the same step on a
truncated table, so full and incremental loads share one code path.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from careloom.clinical.person import number_patients, get_person_keys, build_persons
from careloom.clinical.visit import (
    insert_visits,
    link_preceding_visits,
    number_stays,
    get_visit_keys,
    build_visits,
    with_person_id,
)
from careloom.extracts.patients import settled_patients
from careloom.extracts.stays import get_single_patient_stays, summarise_stay_wards
from careloom.quality.keys import key_violations, require_empty
from careloom.schemas import FACT_TABLES
from careloom.scratch import checkpoint
from careloom.session import run_concurrently
from careloom.site import Blocklist
from careloom.sources.hospital import HospitalSource
from careloom.sources.warehouse import Draft, Release
from careloom.vocabulary import catalog
from careloom.vocabulary.code_maps import registered_code_map

# A table loaded without its parent still needs the parent's ids. They are assigned in the same
# order as in the parent's load, and persisted in these tables to keep incremental loads consistent.
_PROVISIONAL = {"person": "provisional_person", "visit_occurrence": "provisional_visit"}

_VISIT_DEPENDENT_TABLES = (*FACT_TABLES, *_PROVISIONAL.values())
_DEPENDENT_TABLES = {
    "person": ("visit_occurrence", *_VISIT_DEPENDENT_TABLES),
    "visit_occurrence": _VISIT_DEPENDENT_TABLES,
}


def begin_load(draft: Draft, table: str, *, truncate: bool) -> None:
    """On a full refresh, truncate the table and its dependents, as its ids will be reassigned."""
    if truncate:
        draft.clear(table, *_DEPENDENT_TABLES.get(table, ()))
    elif _count_provisional_ids(draft, table):
        raise ValueError(
            f"Stored tables were loaded without {table}; load it with truncation"
        )


def new_patients(release: Release, source: HospitalSource) -> DataFrame:
    """Return the patients not yet loaded, with the next available person ids."""
    patients = settled_patients(source["rss"], source["rum"])
    to_insert = patients.join(
        get_person_keys(release.read("person")), "idpat", "left_anti"
    )
    return number_patients(to_insert, after=release.describe("person").highest_id)


def load_persons(draft: Draft, numbered_patients: DataFrame) -> None:
    """Append new persons. Existing persons are never updated, even if later records differ."""
    persons = checkpoint(
        build_persons(numbered_patients, read_code_map(draft, catalog.GENDER))
    )
    all_persons = draft.read("person").unionByName(persons)
    require_empty(
        key_violations(all_persons, "person_id"), "Null or repeated person ids"
    )
    draft.append("person", persons)


def new_stays(
    release: Release, source: HospitalSource, blocklist: Blocklist
) -> DataFrame:
    """Return the stays not yet loaded, with admission and discharge modes and the next visit ids.

    All three tables have one row per ``sej``, so the joins reuse the aggregates' partitioning.
    """
    modes = summarise_stay_wards(source["rum"]).select(
        "sej", "mode_entree", "mode_sortie"
    )
    to_insert = (
        get_single_patient_stays(source["rss"], blocklist)
        .join(get_visit_keys(release.read("visit_occurrence")), "sej", "left_anti")
        .join(modes, "sej", "left")
    )
    return number_stays(
        to_insert, after=release.describe("visit_occurrence").highest_id
    )


def load_visits(
    draft: Draft, numbered_stays: DataFrame, person_keys: DataFrame
) -> None:
    """Insert visits and recompute the preceding-visit links of the affected persons.

    Relinking is needed because a late-arriving stay can fall between two existing visits.
    """
    new_visits = build_visits(with_person_id(numbered_stays, person_keys))
    n_existing = draft.describe("visit_occurrence").n_rows
    if n_existing and numbered_stays.isEmpty():
        return
    if n_existing:
        visits = insert_visits(new_visits, draft.read("visit_occurrence"))
    else:
        visits = link_preceding_visits(new_visits)
    draft.overwrite("visit_occurrence", visits, n_kept=n_existing)


def resolve_person_keys(draft: Draft, source: HospitalSource) -> DataFrame:
    """Return the existing person keys, or assign provisional ones if persons were never loaded."""
    if "person" in draft.tables:
        return get_person_keys(draft.read("person"))
    patients = source["rum"].select("idpat").dropna().distinct()
    numbered = _assign_provisional_ids(
        draft, "person", patients, "idpat", number_patients
    )
    draft.append(_PROVISIONAL["person"], numbered)
    return draft.read(_PROVISIONAL["person"])


def known_visits(
    draft: Draft, source: HospitalSource, blocklist: Blocklist
) -> DataFrame:
    """Return the existing visit keys, or assign provisional ones if visits were never loaded."""
    if "visit_occurrence" in draft.tables:
        return get_visit_keys(draft.read("visit_occurrence"))
    stays = get_single_patient_stays(source["rss"], blocklist)
    numbered, person_keys = run_concurrently(
        draft.spark,
        lambda: _assign_provisional_ids(
            draft, "visit_occurrence", stays, "sej", number_stays
        ),
        lambda: resolve_person_keys(draft, source),
    )
    draft.append(
        _PROVISIONAL["visit_occurrence"],
        with_person_id(numbered, person_keys).drop("idpat"),
    )
    return draft.read(_PROVISIONAL["visit_occurrence"])


def refreshed_visits(
    draft: Draft, source: HospitalSource, blocklist: Blocklist
) -> DataFrame:
    """Return :func:`known_visits`, rebuilding any provisional keys from the source.

    If a previously assigned id mapping changes, all fact tables are truncated.
    """
    if not _count_provisional_ids(draft, "visit_occurrence"):
        return known_visits(draft, source, blocklist)
    key_cols = ["sej", "visit_occurrence_id", "person_id"]
    previous_keys = draft.read(_PROVISIONAL["visit_occurrence"]).select(*key_cols)
    draft.clear(*_PROVISIONAL.values())
    visit_keys = known_visits(draft, source, blocklist)
    if not previous_keys.subtract(visit_keys.select(*key_cols)).isEmpty():
        draft.clear(*FACT_TABLES)
    return visit_keys


def read_visit_keys(release: Release) -> DataFrame | None:
    """Return the stored visit keys, or ``None`` if :func:`known_visits` must run first."""
    if "visit_occurrence" in release.tables:
        return get_visit_keys(release.read("visit_occurrence"))
    n_provisional = _count_provisional_ids(release, "visit_occurrence")
    return release.read(_PROVISIONAL["visit_occurrence"]) if n_provisional else None


def read_code_map(release: Release, vocabulary: catalog.LocalVocabulary) -> DataFrame:
    """Read the release's mapping from a local vocabulary's codes to their target concepts."""
    relationships = release.read("concept_relationship")
    return registered_code_map(release.read("concept"), relationships, vocabulary)


def _count_provisional_ids(release: Release, table: str) -> int:
    table_info = release.tables.get(_PROVISIONAL.get(table))
    return table_info.n_rows if table_info else 0


def _assign_provisional_ids(
    release: Release,
    table: str,
    df: DataFrame,
    key: str,
    assign_ids: Callable[..., DataFrame],
) -> DataFrame:
    """Return the rows whose ``key`` has no provisional ``table`` id yet, with new ids assigned."""
    if n_assigned := _count_provisional_ids(release, table):
        df = df.join(release.read(_PROVISIONAL[table]), key, "left_anti")
    return assign_ids(df, after=n_assigned)
