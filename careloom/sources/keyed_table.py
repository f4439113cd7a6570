"""Warehouse tables that support upserts by key, stored as a log of row versions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank

from careloom.sources.warehouse import Draft, Release

# Parquet stores min/max statistics per page, so small pages let filters skip more data.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}

# Spark pushes IN lists of up to ten values down as equality filters, and longer ones as a range.
_VALUES_PER_IN_FILTER = 10
_MAX_IN_FILTER_VALUES = 200


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table, stored as ``<name>_versions`` with each row tagged by ``release``.

    An update writes only the changed keys. Files are sorted by the first key column, so a lookup
    reads only the pages containing the requested values, or their range if there are many. That
    column should increase over time, like a date or a sequential id.

    Reads return the latest version of each key, which may have several rows. When the log exceeds
    ``max_folders`` directories, the newest are compacted and their superseded rows are dropped.
    """

    name: str
    key: Sequence[str]
    max_folders: int = 32

    @property
    def log(self) -> str:
        """The name of the version log table in the warehouse."""
        return f"{self.name}_versions"

    def read(self, release: Release) -> DataFrame:
        """Return the latest rows for each key."""
        return self._newest(release.read(self.log)).drop("release")

    def stored_for(self, release: Release, incoming: DataFrame) -> DataFrame:
        """Return the latest stored rows for the keys in ``incoming``, with the same columns."""
        if self.log not in release.tables:
            return incoming.limit(0)
        candidates = release.read(self.log).filter(self._could_be_in(incoming))
        versions = candidates.join(incoming, list(self.key), "left_semi")
        return self._newest(versions).select(*incoming.columns)

    def upsert(self, draft: Draft, updates: DataFrame) -> int:
        """Upsert ``updates``, superseding all rows with matching keys. Returns the number written."""

        def compact(versions: DataFrame) -> DataFrame:
            return self._newest(versions).sortWithinPartitions(self.key[0])

        versions = updates.withColumn(
            "release", lit(draft.number)
        ).sortWithinPartitions(self.key[0])
        n_rows = draft.append(self.log, versions, **_SMALL_PAGE_OPTIONS)
        draft.merge_small_folders(
            self.log, self.max_folders, compact, **_SMALL_PAGE_OPTIONS
        )
        return n_rows

    def _could_be_in(self, incoming: DataFrame) -> Column:
        sort_key = col(self.key[0])
        values = (
            incoming.select(sort_key)
            .dropna()
            .distinct()
            .take(_MAX_IN_FILTER_VALUES + 1)
        )
        if len(values) > _MAX_IN_FILTER_VALUES:
            return sort_key.between(
                *incoming.agg(F.min(sort_key), F.max(sort_key)).first()
            )
        batches = batched((value for (value,) in values), _VALUES_PER_IN_FILTER)
        return reduce(or_, (sort_key.isin(*batch) for batch in batches), lit(False))

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("release"))
        )
        return (
            versions.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .drop("_age")
        )
