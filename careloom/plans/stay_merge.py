"""Incrementally merge new fragments into the stay table without rereading earlier deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, greatest, isnull, least, lit, when

from careloom.extracts.stays import STAY_KEY, aggregate_stays
from careloom.scratch import checkpoint
from careloom.site import BLOCKLIST, Blocklist
from careloom.sources.keyed_table import KeyedTable
from careloom.sources.warehouse import Release, Warehouse

STAYS = KeyedTable("stay", ["sej", "idpat"])
STAY_CHANGES = "stay_change_log"


def detect_stay_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return stays that are new or extend an existing date range, with old and new dates."""
    old_dates = existing.select(
        *STAY_KEY,
        col("start_date").alias("old_start_date"),
        col("end_date").alias("old_end_date"),
        lit(True).alias("is_stored"),
    )
    merged = incoming.join(old_dates, STAY_KEY, "left").withColumns(
        {
            "start_date": least("start_date", "old_start_date"),
            "end_date": greatest("end_date", "old_end_date"),
        }
    )
    is_unchanged = equal_null("start_date", "old_start_date") & equal_null(
        "end_date", "old_end_date"
    )
    change_kind = when(isnull("is_stored"), "inserted").when(~is_unchanged, "updated")
    return (
        merged.withColumn("change_kind", change_kind)
        .dropna(subset="change_kind")
        .drop("is_stored")
    )


def merge_stay_delivery(
    delivery: DataFrame, warehouse: Warehouse, *, blocklist: Blocklist = BLOCKLIST
) -> Release:
    """Upsert ``rss`` rows into the ``stay`` table and append the changes to ``stay_change_log``.

    Only changed stays are written, so the merge is idempotent.
    """
    draft = warehouse.draft()
    incoming = checkpoint(aggregate_stays(delivery, blocklist))
    changes = detect_stay_changes(incoming, STAYS.stored_for(draft, incoming))
    draft.append(STAY_CHANGES, changes.withColumn("release", lit(draft.number)))
    STAYS.upsert(draft, draft.read_written(STAY_CHANGES).select(*incoming.columns))
    return draft.publish()
