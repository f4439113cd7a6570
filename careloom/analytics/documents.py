"""Denormalise each stay into a nested JSON document so a chart can be read without joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from careloom.extracts.labs import with_stay_id
from careloom.operators.joins import lookup
from careloom.schemas import DATE, LONG, TEXT, conform_to_schema, schema_of

DOCUMENT_SCHEMA = schema_of(
    idpat=TEXT,
    sej=TEXT,
    start_date=DATE,
    end_date=DATE,
    wards=ArrayType(TEXT),
    diagnoses=ArrayType(schema_of(code=TEXT, kind=TEXT)),
    n_lab_results=LONG,
)


def build_stay_documents(
    stays: DataFrame,
    rum: DataFrame,
    diag: DataFrame,
    lab_demands: DataFrame,
    lab_results: DataFrame,
) -> DataFrame:
    """Build one document per stay with its wards, diagnoses and lab result count.

    The arrays are deduplicated, so their size is bounded by code cardinality, not row count.
    """
    wards = rum.groupBy("sej").agg(sort_array(collect_set("um")).alias("wards"))
    kind = col("rsstypediagnostic")
    sort_key = struct(col("diag").alias("code"), kind.isNull(), kind.alias("kind"))
    sorted_diagnoses = transform(
        sort_array(collect_set(sort_key)),
        lambda entry: struct(entry["code"], entry["kind"]),
    )
    valid_diagnoses = diag.filter(isnotnull("sej") & isnotnull("diag"))
    diagnoses = valid_diagnoses.groupBy("sej").agg(sorted_diagnoses.alias("diagnoses"))
    lab_counts = (
        with_stay_id(lab_results.groupBy("demand_id").count(), lab_demands)
        .groupBy("sej")
        .agg(F.sum("count").alias("n_lab_results"))
    )
    # All three have one row per stay and are co-partitioned by stay, so the joins need no shuffle.
    stay_details = wards.join(diagnoses, "sej", "full").join(lab_counts, "sej", "full")
    documents = lookup(stays, stay_details, "sej", "left").withColumns(
        {
            "wards": coalesce("wards", array()),
            "diagnoses": coalesce("diagnoses", array()),
            "n_lab_results": zeroifnull("n_lab_results"),
        }
    )
    return conform_to_schema(documents, DOCUMENT_SCHEMA)


def write_documents(documents: DataFrame, path: str) -> None:
    """Write JSON lines to a new folder, under ``start_year=<year>`` or ``start_year=undated``."""
    year = coalesce(F.year("start_date").cast("string"), lit("undated"))
    writer = documents.withColumn("start_year", year).write.partitionBy("start_year")
    writer.json(path, ignoreNullFields=False)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read exported documents, failing on malformed records."""
    return spark.read.json(path, DOCUMENT_SCHEMA, mode="FAILFAST").select(
        *DOCUMENT_SCHEMA.names
    )
