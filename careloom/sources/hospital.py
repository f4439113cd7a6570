"""Read the hospital's source tables from a directory using their declared schemas."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from careloom.schemas import SOURCE_SCHEMAS, conform_to_schema
from careloom.sources import files


class HospitalSource:
    """Reader for source tables, each stored as a ``<table>.parquet`` file or directory.

    ``source["rss"]`` reads a table. The file listing is cached on first access, so all steps of a
    job see the same files and a job opens only the tables it needs. A missing declared column
    raises an error, since the Parquet reader would silently fill it with nulls.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        replacements: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.replacements = dict(replacements or {})
        self._opened = {
            table: conform_to_schema(df, SOURCE_SCHEMAS[table])
            for table, df in self.replacements.items()
        }

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._require_columns(table)
            df = self.spark.read.schema(SOURCE_SCHEMAS[table]).parquet(
                self.path_of(table)
            )
            self._opened.setdefault(table, df)
        return self._opened[table]

    def __contains__(self, table: str) -> bool:
        return table in self.replacements or files.exists(
            self.spark, self.path_of(table)
        )

    def concept_graph(self) -> tuple[DataFrame, DataFrame]:
        """Return the standard vocabulary tables ``concept`` and ``concept_relationship``."""
        return self["concept"], self["concept_relationship"]

    def next_edition(self) -> "HospitalSource":
        """Return a copy that uses the newer ``edition_*`` tables as its standard vocabularies."""
        concepts = self["edition_concept"]
        relationships = self["edition_relationship"]
        return self.replacing(concept=concepts, concept_relationship=relationships)

    def with_extra_mappings(self) -> "HospitalSource":
        """Return a copy with ``extra_mappings`` appended to ``code_mappings``."""
        return self.replacing(
            code_mappings=self["code_mappings"].union(self["extra_mappings"])
        )

    def path_of(self, table: str) -> str:
        """Return the table's Parquet path."""
        return files.join(self.folder, f"{table}.parquet")

    def replacing(self, **tables: DataFrame) -> "HospitalSource":
        """Return a copy with the given tables overridden, e.g. by mappings from CSV files."""
        return HospitalSource(self.spark, self.folder, {**self.replacements, **tables})

    def reopened(self) -> "HospitalSource":
        """Return a copy without cached file listings, so that it reads the current files."""
        return self.replacing()

    def version(self, tables: Iterable[str] = SOURCE_SCHEMAS) -> str | None:
        """Return a fingerprint string that changes whenever any of the tables' files change.

        Returns ``None`` if any table is overridden, because file metadata cannot identify a
        DataFrame's content.
        """
        if self.replacements:
            return None
        paths = [self.path_of(table) for table in tables if table in self]
        return repr([(path, files.fingerprint(self.spark, path)) for path in paths])

    def _require_columns(self, table: str) -> None:
        path = self.path_of(table)
        required = set(SOURCE_SCHEMAS[table].names)
        if required <= set(
            map(
                str.lower, files.read_parquet_column_names(self.spark, path) or required
            )
        ):
            return
        # Partition columns are not in the footer, but discovering them triggers a Spark job.
        if missing := required - set(
            map(str.lower, self.spark.read.parquet(path).columns)
        ):
            raise ValueError(f"{path} lacks the columns {sorted(missing)}")
