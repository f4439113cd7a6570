from careloom import Warehouse
from careloom.plans.stay_merge import STAY_CHANGES, STAYS, merge_stay_delivery
from careloom.schemas import SOURCE_SCHEMAS, literal_table
from tests.comparison import collect_sorted_rows
from tests.hospitals import parse_date

FIRST = parse_date("2024-01-01")
SECOND = parse_date("2024-01-02")
THIRD = parse_date("2024-01-03")


def test_merge_extends_existing_stays_and_inserts_new_stays(spark, tmp_path):
    def merge_stays(**dates_by_stay):
        rows = [
            ("P", stay_id, None, *dates) for stay_id, dates in dates_by_stay.items()
        ]
        batch_df = literal_table(spark, rows, SOURCE_SCHEMAS["rss"])
        return merge_stay_delivery(batch_df, Warehouse(spark, tmp_path))

    merge_stays(
        grows=(FIRST, SECOND),
        same=(FIRST, THIRD),
        undated=(None, None),
        absent=(FIRST, FIRST),
    )
    batch = dict.fromkeys(["grows", "same", "undated", "new"], (THIRD, SECOND))
    release = merge_stays(**batch)
    assert collect_sorted_rows(STAYS.read(release).drop("idpat")) == [
        ("absent", FIRST, FIRST),
        ("grows", FIRST, THIRD),
        ("new", SECOND, THIRD),
        ("same", FIRST, THIRD),
        ("undated", SECOND, THIRD),
    ]
    assert collect_sorted_rows(
        release.read_written(STAY_CHANGES), "sej", "change_kind", "old_end_date"
    ) == [
        ("grows", "updated", SECOND),
        ("new", "inserted", None),
        ("undated", "updated", None),
    ]
    rerun_release = merge_stays(**batch)
    assert rerun_release.read_written(STAY_CHANGES).isEmpty()
    assert collect_sorted_rows(STAYS.read(rerun_release)) == collect_sorted_rows(
        STAYS.read(release)
    )
