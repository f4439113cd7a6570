"""Streaming versions of the nightly loads. See ``runner.start`` for ``interval``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from careloom.extracts.stays import STAY_KEY, date_bounds, clean_stay_fragments
from careloom.plans import clinical_steps
from careloom.plans.fact_steps import load_arrived_results
from careloom.plans.vocabulary_steps import load_catalog, seed_standard_vocabularies
from careloom.session import run_concurrently
from careloom.site import BLOCKLIST, Blocklist
from careloom.sources.hospital import HospitalSource
from careloom.sources.keyed_table import KeyedTable
from careloom.sources.warehouse import Draft, Warehouse
from careloom.streaming import runner
from careloom.vocabulary import catalog

CURRENT_STAYS = KeyedTable("current_stays", ["sej", "idpat"])

# The source tables from which the measurement stream registers codes, mappings and visits.
_REGISTRATION_SOURCE_TABLES = (
    "dict_lab_concepts",
    "dict_lab_units",
    "code_mappings",
    "rss",
    "rum",
)


@dataclass(frozen=True)
class MeasurementLoad:
    """Loads each batch using the visits in its release and the orders currently in the source.

    Lookups are resolved per batch, so a nightly load can safely reassign person ids in between.
    """

    source: HospitalSource
    blocklist: Blocklist = BLOCKLIST
    max_folders: int = 32

    def register(self, draft: Draft) -> DataFrame:
        """Register new lab codes, mappings and stays if their files changed; return the visits."""
        source = self.source.reopened()
        version = source.version(_REGISTRATION_SOURCE_TABLES)
        visits = clinical_steps.read_visit_keys(draft)
        if (
            visits is None
            or version is None
            or version != draft.stream_inputs.get("measurement")
        ):
            visits, _ = run_concurrently(
                source.spark,
                lambda: clinical_steps.known_visits(draft, source, self.blocklist),
                lambda: load_catalog(draft, source, catalog.LAB_VOCABULARIES),
            )
            draft.stream_inputs["measurement"] = version
        return visits

    def append(self, draft: Draft, batch: DataFrame) -> int:
        """Append the batch and any pending results that can now be matched."""
        n_added = load_arrived_results(
            draft, self.source.reopened(), self.register(draft), batch
        )
        draft.merge_small_folders("measurement", self.max_folders)
        return n_added


def prepare_measurement_load(
    source: HospitalSource, warehouse: Warehouse, *, blocklist: Blocklist = BLOCKLIST
) -> MeasurementLoad:
    """Register the lab vocabularies and visit keys up front so the first batch can skip that."""
    seed_standard_vocabularies(warehouse, source)
    load = MeasurementLoad(source, blocklist)
    draft = warehouse.draft()
    load.register(draft)
    draft.publish()
    return load


def load_measurements(
    lab_results: DataFrame,
    load: MeasurementLoad,
    warehouse: Warehouse,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Append incoming results to ``measurement``, continuing the existing id sequence.

    A result that arrives before its order is buffered in ``waiting_lab_results`` and loaded with
    the first batch after the order arrives.
    """
    return runner.start("measurement", lab_results, warehouse, load.append, interval)


def register_diagnosis_codes(
    diag: DataFrame,
    source: HospitalSource,
    warehouse: Warehouse,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Register a local concept for each diagnosis code the first time it appears."""
    seed_standard_vocabularies(warehouse, source, ["concept"])

    def register_codes(draft: Draft, batch: DataFrame) -> int:
        load_catalog(draft, source.replacing(diag=batch), [catalog.DIAGNOSIS_CODES])
        return draft.describe("concept").n_added

    return runner.start("diagnosis_codes", diag, warehouse, register_codes, interval)


def track_stays(
    rss: DataFrame,
    warehouse: Warehouse,
    *,
    blocklist: Blocklist = BLOCKLIST,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``current_stays``: each stay's dates, from fragments arriving in any order."""
    stays = (
        clean_stay_fragments(rss, blocklist)
        .groupBy(*STAY_KEY)
        .agg(*date_bounds(), count("*").alias("n_fragments"))
    )
    return runner.start(
        CURRENT_STAYS.name, stays, warehouse, CURRENT_STAYS.upsert, interval
    )
