"""Explicit schemas for the source and target tables. Schemas are never inferred from data."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
DATETIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_VALIDITY_COLUMNS = {
    "valid_start_date": DATE,
    "valid_end_date": DATE,
    "invalid_reason": TEXT,
}

# The OMOP Common Data Model (CDM) columns that the loads populate, in CDM order.
TARGET_SCHEMAS = {
    "vocabulary": schema_of(
        vocabulary_id=TEXT,
        vocabulary_name=TEXT,
        vocabulary_reference=TEXT,
        vocabulary_version=TEXT,
        vocabulary_concept_id=LONG,
    ),
    "concept": schema_of(
        concept_id=LONG,
        concept_name=TEXT,
        domain_id=TEXT,
        vocabulary_id=TEXT,
        concept_class_id=TEXT,
        standard_concept=TEXT,
        concept_code=TEXT,
        **_VALIDITY_COLUMNS,
    ),
    "concept_relationship": schema_of(
        concept_id_1=LONG, concept_id_2=LONG, relationship_id=TEXT, **_VALIDITY_COLUMNS
    ),
    "source_to_concept_map": schema_of(
        source_code=TEXT,
        source_concept_id=LONG,
        source_vocabulary_id=TEXT,
        source_code_description=TEXT,
        target_concept_id=LONG,
        target_vocabulary_id=TEXT,
        **_VALIDITY_COLUMNS,
    ),
    "person": schema_of(
        person_id=LONG,
        gender_concept_id=LONG,
        year_of_birth=INT,
        month_of_birth=INT,
        day_of_birth=INT,
        birth_datetime=DATETIME,
        race_concept_id=LONG,
        ethnicity_concept_id=LONG,
        location_id=LONG,
        provider_id=LONG,
        care_site_id=LONG,
        person_source_value=TEXT,
        gender_source_value=TEXT,
        gender_source_concept_id=LONG,
        race_source_value=TEXT,
        race_source_concept_id=LONG,
        ethnicity_source_value=TEXT,
        ethnicity_source_concept_id=LONG,
    ),
    "visit_occurrence": schema_of(
        visit_occurrence_id=LONG,
        person_id=LONG,
        visit_concept_id=LONG,
        visit_start_date=DATE,
        visit_start_datetime=DATETIME,
        visit_end_date=DATE,
        visit_end_datetime=DATETIME,
        visit_type_concept_id=LONG,
        provider_id=LONG,
        care_site_id=LONG,
        visit_source_value=TEXT,
        visit_source_concept_id=LONG,
        admitted_from_concept_id=LONG,
        admitted_from_source_value=TEXT,
        discharged_to_concept_id=LONG,
        discharged_to_source_value=TEXT,
        preceding_visit_occurrence_id=LONG,
    ),
    "condition_occurrence": schema_of(
        condition_occurrence_id=LONG,
        person_id=LONG,
        condition_concept_id=LONG,
        condition_start_date=DATE,
        condition_end_date=DATE,
        condition_type_concept_id=LONG,
        condition_status_concept_id=LONG,
        provider_id=LONG,
        visit_occurrence_id=LONG,
        visit_detail_id=LONG,
        condition_source_value=TEXT,
        condition_source_concept_id=LONG,
        condition_status_source_value=TEXT,
    ),
    "procedure_occurrence": schema_of(
        procedure_occurrence_id=LONG,
        person_id=LONG,
        procedure_concept_id=LONG,
        procedure_date=DATE,
        procedure_type_concept_id=LONG,
        visit_occurrence_id=LONG,
        visit_detail_id=LONG,
        procedure_source_value=TEXT,
        procedure_source_concept_id=LONG,
    ),
    "measurement": schema_of(
        measurement_id=LONG,
        person_id=LONG,
        measurement_concept_id=LONG,
        measurement_date=DATE,
        measurement_type_concept_id=LONG,
        value_as_number=DOUBLE,
        unit_concept_id=LONG,
        range_low=DOUBLE,
        range_high=DOUBLE,
        visit_occurrence_id=LONG,
        measurement_source_value=TEXT,
        measurement_source_concept_id=LONG,
        unit_source_value=TEXT,
        unit_source_concept_id=LONG,
        value_source_value=TEXT,
    ),
}

VOCABULARY_TABLES = (
    "vocabulary",
    "concept",
    "concept_relationship",
    "source_to_concept_map",
)
FACT_TABLES = ("condition_occurrence", "procedure_occurrence", "measurement")
CLINICAL_TABLES = ("person", "visit_occurrence", *FACT_TABLES)

_MAPPING_SCHEMA = schema_of(
    source_concept=TEXT,
    vocabulary_id=TEXT,
    target_concept_id=LONG,
    target_vocabulary_id=TEXT,
)

# The hospital's tables keep their original French column names; see the glossary in the README.
SOURCE_SCHEMAS = {
    "rss": schema_of(idpat=TEXT, sej=TEXT, ddn=DATE, rssdentree=DATE, rssdsortie=DATE),
    "rum": schema_of(
        idpat=TEXT,
        sej=TEXT,
        rumsexe=INT,
        rumdentree=DATE,
        rumdsortie=DATE,
        um=TEXT,
        rummodeentree=TEXT,
        rummodesortie=TEXT,
        ummodehospitalisation=TEXT,
    ),
    "diag": schema_of(idpat=TEXT, sej=TEXT, rsstypediagnostic=TEXT, diag=TEXT),
    "lab_demands": schema_of(id=LONG, idpat=TEXT, sej=TEXT),
    "lab_results": schema_of(
        demand_id=LONG,
        concept_id=LONG,
        unit_id=LONG,
        date_result=DATETIME,
        value=DOUBLE,
        verbatim=TEXT,
    ),
    "dict_lab_concepts": schema_of(
        id=LONG, concept_name=TEXT, norm_lower=DOUBLE, norm_upper=DOUBLE
    ),
    "dict_lab_units": schema_of(id=LONG, unit_name=TEXT),
    "dict_mode_ent": schema_of(code=TEXT, libelle=TEXT),
    "dict_mode_sor": schema_of(code=TEXT, libelle=TEXT),
    "code_mappings": _MAPPING_SCHEMA,
    "concept": TARGET_SCHEMAS["concept"],
    "concept_relationship": TARGET_SCHEMAS["concept_relationship"],
    "extra_mappings": _MAPPING_SCHEMA,
    "edition_concept": TARGET_SCHEMAS["concept"],
    "edition_relationship": TARGET_SCHEMAS["concept_relationship"],
}


def conform_to_schema(
    df: DataFrame, schema: StructType, *, fill_missing: bool = False
) -> DataFrame:
    """Select columns by name in schema order and cast them to the schema's types.

    Missing columns raise ``ValueError``, or are filled with nulls if ``fill_missing`` is set.
    """
    missing = [name for name in schema.names if name not in df.columns]
    if missing and not fill_missing:
        raise ValueError(f"Expected the columns {missing}, but found only {df.columns}")
    projection = []
    for field in schema:
        value = "NULL" if field.name in missing else f"`{field.name}`"
        projection.append(
            f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return df.selectExpr(*projection)


def conform_to_target(table: str, df: DataFrame) -> DataFrame:
    """Conform ``df`` to a target table's schema, filling missing columns with nulls."""
    return conform_to_schema(df, TARGET_SCHEMAS[table], fill_missing=True)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows, with size statistics for the optimizer."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
