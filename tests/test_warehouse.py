from types import SimpleNamespace

import pytest
from pyspark.sql.functions import upper

from careloom import Warehouse
from careloom.schemas import LONG, TARGET_SCHEMAS, TEXT, literal_table, schema_of
from careloom.scratch import new_scratch_path, get_checkpoint_dir
from careloom.session import run_concurrently
from careloom.sources.keyed_table import KeyedTable
from tests.comparison import collect_sorted_rows
from tests.event_log import recorded


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


@pytest.fixture
def notes(spark):
    return lambda *rows: literal_table(spark, rows, schema_of(note_id=LONG, text=TEXT))


def test_changes_are_visible_only_after_publish(warehouse, notes):
    warehouse.save(note=notes((1, "old")))
    draft = warehouse.draft()
    assert draft.append("note", notes((5, "new")).select("text", "note_id")) == 1
    assert collect_sorted_rows(draft.read("note")) == [(1, "old"), (5, "new")]
    assert collect_sorted_rows(warehouse.read("note")) == [(1, "old")]

    release = draft.publish()
    metadata = release.describe("note")
    assert (metadata.n_rows, metadata.n_added, metadata.highest_id) == (2, 1, 5)
    assert collect_sorted_rows(warehouse.read("note")) == [(1, "old"), (5, "new")]
    assert collect_sorted_rows(release.read_written("note")) == [(5, "new")]
    assert collect_sorted_rows(warehouse.release(1).read("note")) == [(1, "old")]


def test_table_can_be_overwritten_while_reading_from_it(warehouse, notes):
    stored_df = warehouse.store("note", notes((1, "a")))
    updated_df = stored_df.withColumn("text", upper("text"))
    assert collect_sorted_rows(warehouse.store("note", updated_df)) == [(1, "A")]


def test_superseded_paths_are_listed_but_not_deleted(warehouse, notes):
    first_release = warehouse.save(note=notes((1, "a")), other=notes((9, "z")))
    warehouse.save(note=notes((2, "b")))
    assert warehouse.superseded_paths(keep_releases=2) == []
    assert warehouse.superseded_paths(keep_releases=1) == first_release.paths("note")
    assert collect_sorted_rows(first_release.read("note")) == [(1, "a")]


def test_failed_write_preserves_previous_release(warehouse, notes):
    warehouse.save(note=notes((1, "a")))
    failing_df = (
        notes((2, "b"), (3, "c"))
        .repartition(2)
        .filter("assert_true(note_id < 3) IS NULL")
    )
    with pytest.raises(Exception, match="is not true"):
        warehouse.save(note=failing_df, other=notes((9, "z")))
    assert list(warehouse.latest().tables) == ["note"]
    assert collect_sorted_rows(warehouse.read("note")) == [(1, "a")]


def test_conflicting_publish_is_rejected(warehouse, notes):
    first_draft = warehouse.draft()
    second_draft = warehouse.draft()
    first_draft.append("note", notes((1, "first")))
    second_draft.append("note", notes((2, "second")))
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert collect_sorted_rows(warehouse.read("note")) == [(1, "first")]


def test_draft_resumes_only_with_same_run_id(spark, warehouse, notes):
    warehouse.draft("monday").append("note", notes((1, "a")))
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.draft("tuesday").written == []
    resumed_draft = reopened.draft("monday")
    assert resumed_draft.written == ["note"]
    assert collect_sorted_rows(resumed_draft.publish().read("note")) == [(1, "a")]
    assert reopened.draft("monday").written == []


def test_cleared_table_preserves_schema_on_disk(spark, warehouse, notes):
    warehouse.save(note=notes((1, "a")))
    draft = warehouse.draft()
    draft.clear("note", "never_written")
    stored_df = spark.read.parquet(*draft.publish().paths("note"))
    assert (stored_df.columns, stored_df.count()) == (["note_id", "text"], 0)


def test_reading_unwritten_table_requires_known_schema(warehouse):
    assert warehouse.read("person").schema == TARGET_SCHEMAS["person"]
    with pytest.raises(KeyError):
        warehouse.read("persons")


def test_upserts_replace_all_rows_per_key_and_are_compacted(warehouse, notes):
    batches = [
        [(1, "a"), (1, "b"), (2, "c")],
        [(1, "d")],
        [],
        [(3, "e")],
        [(2, "f")],
        [(1, "g")],
    ]
    table = KeyedTable("note", ["note_id"], max_folders=3)
    expected = {}
    for batch in batches:
        draft = warehouse.draft()
        table.upsert(draft, notes(*batch))
        release = draft.publish()
        expected |= {key: [row for row in batch if row[0] == key] for key, _ in batch}
        assert collect_sorted_rows(table.read(release)) == sorted(
            sum(expected.values(), [])
        )
        assert len(release.paths(table.log)) <= 3
    assert collect_sorted_rows(table.stored_for(release, notes((2, "")))) == [(2, "f")]


def test_selective_key_lookup_avoids_full_table_scan(spark, warehouse, notes, tmp_path):
    table = KeyedTable("note", ["note_id"])
    draft = warehouse.draft()
    table.upsert(
        draft, spark.range(300_000).selectExpr("id AS note_id", "string(id) AS text")
    )
    with recorded(spark, tmp_path) as metrics:
        actual = collect_sorted_rows(
            table.stored_for(draft, notes(*((key, "") for key in range(12))))
        )
    assert actual == [(key, str(key)) for key in range(12)]
    assert metrics.rows_read() < 300_000 / 5


def test_compaction_merges_only_small_folders(spark, warehouse, notes):
    draft = warehouse.draft()
    draft.append(
        "note", spark.range(20_000).selectExpr("id AS note_id", "string(id) AS text")
    )
    (large_folder,) = draft.paths("note")
    for key in range(20_000, 20_005):
        draft.append("note", notes((key, "late")))
        draft.merge_small_folders("note", 3)
        assert len(draft.paths("note")) <= 3 and draft.paths("note")[0] == large_folder
    metadata = draft.describe("note")
    assert (
        metadata.n_rows
        == metadata.n_added
        == draft.read("note").distinct().count()
        == 20_005
    )


def test_scratch_data_uses_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(
        spark
    )
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir.rstrip("/"))
    assert Warehouse(spark).root.startswith(checkpoint_dir.rstrip("/"))


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_remaining_concurrent_actions_complete_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
