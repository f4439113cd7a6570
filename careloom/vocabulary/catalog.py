"""The hospital's local vocabularies and the builders that bundle them for registration."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit

from careloom.functions.text import concept_label
from careloom.operators.joins import union_all
from careloom.schemas import INT, TEXT, conform_to_schema, literal_table, schema_of
from careloom.scratch import materialize
from careloom.sources.hospital import HospitalSource

_DESCRIPTOR_COLUMNS = {
    "vocabulary_id": TEXT,
    "vocabulary_name": TEXT,
    "vocabulary_reference": TEXT,
    "vocabulary_version": TEXT,
}
_CODE_COLUMNS = {"source_code": TEXT, "source_label": TEXT}

CodeListReader = Callable[[HospitalSource], DataFrame]


@dataclass(frozen=True)
class LocalVocabulary:
    """A hospital-specific code list.

    ``codes`` returns ``source_code`` and ``source_label``. Concept ids are assigned in batch order:
    ``batches`` holds the batch number of the vocabulary's own concept, then that of its codes.
    ``target_domain_id`` is the required target domain for its manual mappings.
    """

    vocabulary_id: str
    name: str
    domain_id: str
    concept_class_id: str
    target_domain_id: str | None
    batches: tuple[int, int]
    codes: CodeListReader


@dataclass(frozen=True)
class VocabularyBundle:
    """Vocabulary descriptors and codes to register, each row tagged with its ``batch``."""

    descriptors: DataFrame
    codes: DataFrame


def _static_code_reader(labels: dict[str, str]) -> CodeListReader:
    return lambda source: literal_table(
        source.spark, labels.items(), schema_of(**_CODE_COLUMNS)
    )


def _dictionary_code_reader(
    table: str, code_col: str, label_col: str
) -> CodeListReader:
    return lambda source: source[table].select(
        col(code_col).cast("string").alias("source_code"),
        col(label_col).alias("source_label"),
    )


def _observed_code_reader(
    table: str, code_col: str, label_prefix: str
) -> CodeListReader:
    return lambda source: (
        source[table]
        .select(col(code_col).alias("source_code"))
        .distinct()
        .withColumn("source_label", concept_label(label_prefix, "source_code"))
    )


# The ids, names, domains, classes and labels of the seven local vocabularies in the target.
GENDER = LocalVocabulary(
    vocabulary_id="LV_GENDER",
    name="Local vocabulary : gender",
    domain_id="Gender",
    concept_class_id="Gender",
    target_domain_id="Gender",
    batches=(1, 2),
    codes=_static_code_reader(
        {
            "GENDER:M": "Sexe masculin",
            "GENDER:F": "Sexe féminin",
            "GENDER:I": "Sexe indéterminé",
        }
    ),
)
ENTRY_MODES = LocalVocabulary(
    vocabulary_id="LV_VISIT_FROM",
    name="Local vocabulary : visit from",
    domain_id="Visit from",
    concept_class_id="Visit from",
    target_domain_id="Visit",
    batches=(3, 5),
    codes=_dictionary_code_reader("dict_mode_ent", "code", "libelle"),
)
EXIT_MODES = LocalVocabulary(
    vocabulary_id="LV_VISIT_TO",
    name="Local vocabulary : visit to",
    domain_id="Visit to",
    concept_class_id="Visit to",
    target_domain_id="Visit",
    batches=(4, 6),
    codes=_dictionary_code_reader("dict_mode_sor", "code", "libelle"),
)
DIAGNOSIS_TYPE_LABELS = {
    "DP": "Diagnostic primaire",
    "DR": "Diagnostic relié",
    "DAS": "Diagnostic associé significatif",
    "DAD": "Diagnostic associé documentaire",
}
DIAGNOSIS_TYPES = LocalVocabulary(
    vocabulary_id="LV_DIAGNOSTIC_TYPE",
    name="Local vocabulary : diagnostic type",
    domain_id="Diagnostic type",
    concept_class_id="Diagnostic type",
    target_domain_id="Condition Status",
    batches=(7, 8),
    codes=_static_code_reader(DIAGNOSIS_TYPE_LABELS),
)
DIAGNOSIS_CODES = LocalVocabulary(
    vocabulary_id="LV_CIM10",
    name="Local vocabulary : cim10",
    domain_id="Condition",
    concept_class_id="CIM 10 code",
    target_domain_id=None,
    batches=(9, 10),
    codes=_observed_code_reader("diag", "diag", "Local_CIM10_"),
)
LAB_TESTS = LocalVocabulary(
    vocabulary_id="LV_MEASUREMENT",
    name="Local vocabulary : measurement",
    domain_id="Measurement",
    concept_class_id="Lab Test",
    target_domain_id="Measurement",
    batches=(11, 12),
    codes=_dictionary_code_reader("dict_lab_concepts", "id", "concept_name"),
)
LAB_UNITS = LocalVocabulary(
    vocabulary_id="LV_UNITS",
    name="Local vocabulary : units",
    domain_id="Unit",
    concept_class_id="Unit",
    target_domain_id="Unit",
    batches=(13, 14),
    codes=_observed_code_reader("dict_lab_units", "unit_name", "label_"),
)
_VOCABULARY_REFERENCE = "Local vocabulary"
_VOCABULARY_VERSION = "v1"

VISIT_VOCABULARIES = (ENTRY_MODES, EXIT_MODES)
DIAGNOSIS_VOCABULARIES = (DIAGNOSIS_TYPES, DIAGNOSIS_CODES)
LAB_VOCABULARIES = (LAB_TESTS, LAB_UNITS)
ALL_VOCABULARIES = (
    GENDER,
    *VISIT_VOCABULARIES,
    *DIAGNOSIS_VOCABULARIES,
    *LAB_VOCABULARIES,
)

# Diagnosis codes are mapped through the CIM10 vocabulary; all other codes are mapped directly.
DIRECTLY_MAPPED_VOCABULARIES = tuple(
    vocab for vocab in ALL_VOCABULARIES if vocab.target_domain_id
)
FILE_MAPPED_VOCABULARIES = (GENDER, DIAGNOSIS_TYPES, *LAB_VOCABULARIES)


def expected_domain() -> Column:
    """Return the required target domain for the row's ``vocabulary_id``."""
    pairs = [
        (vocab.vocabulary_id, vocab.target_domain_id)
        for vocab in DIRECTLY_MAPPED_VOCABULARIES
    ]
    return create_map(*(lit(value) for pair in pairs for value in pair))[
        col("vocabulary_id")
    ]


def distinct_source_codes(
    source: HospitalSource, vocabularies: Sequence[LocalVocabulary]
) -> DataFrame:
    """Return the distinct non-null ``vocabulary_id`` and ``source_code`` pairs in the source."""
    codes = _read_catalog_codes(source, vocabularies).select(
        "vocabulary_id", "source_code"
    )
    return codes.dropna().distinct()


def build_catalog_bundle(
    source: HospitalSource, vocabularies: Sequence[LocalVocabulary]
) -> VocabularyBundle:
    """Build a bundle of the given catalog vocabularies and their current source codes."""
    descriptors = [
        (
            vocab.vocabulary_id,
            vocab.name,
            _VOCABULARY_REFERENCE,
            _VOCABULARY_VERSION,
            vocab.batches[0],
        )
        for vocab in vocabularies
    ]
    return VocabularyBundle(
        literal_table(
            source.spark, descriptors, schema_of(**_DESCRIPTOR_COLUMNS, batch=INT)
        ),
        _read_catalog_codes(source, vocabularies),
    )


def build_custom_bundle(
    descriptors: DataFrame, codes: DataFrame, domain_id: str, concept_class_id: str
) -> VocabularyBundle:
    """Build a bundle for a vocabulary outside the catalog. A missing column raises an error.

    ``descriptors`` needs ``vocabulary_id``, ``vocabulary_name``, ``vocabulary_reference`` and
    ``vocabulary_version``; ``codes`` needs ``source_code``, ``source_label`` and ``vocabulary_id``.
    """
    codes = conform_to_schema(codes, schema_of(**_CODE_COLUMNS, vocabulary_id=TEXT))
    # A descriptor is often a row of literals, and constant folding would eliminate the join key.
    descriptors = materialize(
        conform_to_schema(descriptors, schema_of(**_DESCRIPTOR_COLUMNS))
    )
    return VocabularyBundle(
        descriptors.withColumn("batch", lit(1)),
        _with_concept_metadata(codes, domain_id, concept_class_id, batch=2),
    )


def _read_catalog_codes(
    source: HospitalSource, vocabularies: Sequence[LocalVocabulary]
) -> DataFrame:
    return union_all(
        _with_concept_metadata(
            vocab.codes(source).withColumn("vocabulary_id", lit(vocab.vocabulary_id)),
            vocab.domain_id,
            vocab.concept_class_id,
            vocab.batches[1],
        )
        for vocab in vocabularies
    )


def _with_concept_metadata(
    codes: DataFrame, domain_id: str, concept_class_id: str, batch: int
) -> DataFrame:
    metadata = {
        "domain_id": domain_id,
        "concept_class_id": concept_class_id,
        "batch": batch,
    }
    return codes.withColumns({name: lit(value) for name, value in metadata.items()})
