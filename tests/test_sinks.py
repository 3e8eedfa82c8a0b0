"""Tests for sink file compatibility with external readers and for atomic commits."""

import csv
import json
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from civicpress.session import session_conf
from civicpress.sinks.snapshots import (
    KeyConstraintError,
    IncompatibleSchemaError,
    materialize,
    publish_snapshot,
)
from civicpress.sinks.tables import KeyedTable
from civicpress.sinks.versions import NeverWritten
from civicpress.storage import Location, checkpointed, new_scratch_folder
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    create_df,
    sum_plan_metric,
    crash_before_commit,
)

SCHEMA = (
    "text string, count int, amount double, flag boolean, day date, at timestamp_ntz"
)
EDGE_CASE_STRINGS = [
    ' "quoted", \\ ',
    "two\r\nlines\n",
    "\r",
    "#first",
    "007",
    "é😀 ",
    "\0",
    "\\N",
    "",
]
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
ROWS = [
    *[
        (text, 7, 12345678.9, True, date(2024, 3, 5), DST_GAP_TIMESTAMP)
        for text in EDGE_CASE_STRINGS
    ],
    ("x", -1, 1e-9, False, date(1500, 3, 1), datetime(1500, 3, 1, 0, 0, 0, 1)),
    ("first", 0, 0.0, False, date.min, datetime.min),
    ("last", 0, 1e300, False, date.max, datetime.max),
    (None,) * 6,
]


def read_csv_records(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file, strict=True))


def places(spark, *ids: str | None):
    return create_df(spark, "id string, size int", [(place_id, 1) for place_id in ids])


def test_feed_writes_valid_json_with_all_columns(spark, workspace):
    feed = workspace.feed("odd")
    assert feed.replace(create_df(spark, SCHEMA, ROWS)).rows == len(ROWS)
    assert_same_rows(feed.read(), ROWS)
    (file,) = list_data_files(feed)
    records = json.loads(file.read_bytes())
    assert [record["text"] for record in records] == [row[0] for row in ROWS]
    assert list(records[0].values())[1:] == [
        *(7, 12345678.9, True),
        *("2024-03-05", "2024-03-10 02:30:00.000000"),
    ]
    assert records[-1] == dict.fromkeys(feed.read().columns)


def test_each_feed_part_file_is_valid_json_array(spark, workspace):
    feed = workspace.feed("numbers")
    df = spark.range(0, 40, numPartitions=4).filter("id >= 14")
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        feed.replace(df, rows_per_file=3)
    arrays = [json.loads(file.read_bytes()) for file in list_data_files(feed)]
    assert max(map(len, arrays)) == 3
    assert sorted(record["id"] for array in arrays for record in array) == list(
        range(14, 40)
    )

    feed.replace(df, single_file=True)
    assert [len(json.loads(file.read_bytes())) for file in list_data_files(feed)] == [
        26
    ]


def test_publish_path_accesses_do_not_grow_with_file_count(spark, workspace):
    def count_path_accesses(name: str, rows_per_file: int) -> int:
        with patch.object(
            Location, "_java", autospec=True, side_effect=Location._java
        ) as java_spy:
            workspace.feed(name).replace(
                spark.range(0, 60, 1, 2), rows_per_file=rows_per_file
            )
        return java_spy.call_count

    assert count_path_accesses("few", 30) == count_path_accesses("many", 1)
    assert len(list_data_files(workspace.feed("many"))) == 60


def test_crash_during_index_write_preserves_previous_index(spark, workspace):
    def crash_mid_write(file: Path, text: str, encoding: str) -> None:
        file.write_bytes(text[:9].encode(encoding))
        raise SimulatedCrash

    workspace.dataset("places").replace(places(spark, "old"))
    dataset = workspace.labelled("run").dataset("places")
    with patch.object(Path, "write_text", crash_mid_write), pytest.raises(
        SimulatedCrash
    ):
        dataset.replace(places(spark, "new"))
    assert_same_rows(dataset.read_announced(), [("old", 1)])
    assert dataset.replace(places(spark, "new")).number == 2
    assert_same_rows(dataset.read_announced(), [("new", 1)])


def test_replace_text_supports_non_local_file_systems(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.remote.link./data", tmp_path.as_uri())
    file = Location(spark, "viewfs://remote/data/index.json")
    for text in ("old", "new"):
        file.replace_text(text)
        assert file.read_text() == text


def test_readers_see_only_committed_snapshots(spark, workspace):
    dataset = workspace.dataset("places")
    valid_df = places(spark, "a", "b", "c")
    assert publish_snapshot(valid_df, dataset, "id").number == 1
    assert publish_snapshot(places(spark, "a", "b"), dataset).number == 2
    failure_cases = [
        (IncompatibleSchemaError, valid_df.withColumn("size", lit("1"))),
        (KeyConstraintError, places(spark, "a", "a", "c")),
        (SimulatedCrash, valid_df),
    ]
    for error, df in failure_cases:
        with crash_before_commit("datasets/places", 3), pytest.raises(error):
            publish_snapshot(df, dataset)
        assert dataset.read().count() == dataset.read_announced().count() == 2
    assert publish_snapshot(places(spark), dataset).number == 3
    assert dataset.read_announced().isEmpty()


def test_dataset_writes_valid_csv_with_header_in_each_file(spark, workspace):
    dataset = workspace.dataset("odd")
    version = dataset.replace(create_df(spark, SCHEMA, ROWS).repartition(2))
    assert_same_rows(dataset.read(), ROWS)
    assert version.bytes == sum(
        file.stat().st_size for file in list_data_files(dataset)
    )
    files = [read_csv_records(file) for file in list_data_files(dataset)]
    assert [records[0] for records in files] == [dataset.read().columns] * 2
    texts = [record[0] for records in files for record in records[1:]]
    assert sorted(texts) == sorted(row[0] or "" for row in ROWS)


def test_empty_tables_are_still_written(spark, workspace):
    feed = workspace.feed("none")
    dataset = workspace.dataset("none")
    assert feed.replace(places(spark)).rows == dataset.replace(places(spark)).rows == 0
    assert [file.read_text() for file in list_data_files(feed)] == ["[]"]
    assert [file.read_text() for file in list_data_files(dataset)] == ["id,size\n"]
    assert feed.read().isEmpty() and dataset.read().isEmpty()


def test_failed_write_preserves_previous_version(spark, workspace):
    dataset = workspace.dataset("numbers")
    df = spark.range(0, 10, numPartitions=2)
    with pytest.raises(NeverWritten):
        dataset.read()
    dataset.replace(df)
    with pytest.raises(PySparkException, match="lost"):
        dataset.replace(df.selectExpr("if(id = 9, raise_error('lost'), -id) AS id"))
    assert_same_rows(dataset.read(), df.collect())


def test_output_can_be_overwritten_from_its_own_data(spark, workspace):
    feed = workspace.feed("numbers")
    feed.replace(spark.range(2))
    original_df = feed.read()
    feed.replace(original_df.withColumn("id", col("id") + 10))
    assert_same_rows(feed.read(), [(10,), (11,)])
    assert_same_rows(original_df, [(0,), (1,)])


def test_conflicting_commit_fails(spark, workspace):
    table = workspace.table("places")
    first = table.prepare(places(spark, "a"))
    second = table.prepare(places(spark, "b"))
    table.commit(first)
    with pytest.raises(FileExistsError):
        table.commit(second)
    assert_same_rows(table.read(), [("a", 1)])


def test_writes_are_idempotent_per_label(spark, workspace):
    for label, place_id in [("first", "a"), ("first", "again"), ("second", "b")]:
        workspace.labelled(label).partitioned_table("places").append(
            places(spark, place_id)
        )
    assert_same_rows(workspace.partitioned_table("places").read(), [("a", 1), ("b", 1)])


def test_publish_rejects_incompatible_schemas_and_key_violations(spark, workspace):
    dataset = workspace.dataset("places")
    df = places(spark, "a", "b")
    publish_snapshot(df, dataset, "id")
    failure_cases = [
        (
            IncompatibleSchemaError,
            "size from int to string",
            df.withColumn("size", lit("1")),
        ),
        (IncompatibleSchemaError, "size from int to missing", df.drop("size")),
        (KeyConstraintError, "id is null", places(spark, "a", None)),
        (KeyConstraintError, "id repeats", places(spark, "a", "a")),
    ]
    for error, message, invalid_df in failure_cases:
        with pytest.raises(error, match=message):
            publish_snapshot(invalid_df, dataset)
    with pytest.raises(KeyConstraintError, match="size"):
        publish_snapshot(df, dataset, unique_on=["size"])

    evolved_version = publish_snapshot(
        df.withColumn("new", lit(0)), dataset, primary_key="size"
    )
    assert (evolved_version.number, evolved_version.primary_key) == (2, "id")


def test_replace_partitions_preserves_other_partitions(spark, workspace):
    table = workspace.partitioned_table("places")
    table.replace_partitions(places(spark, "a", "b:1", "c"), "id", ["a", "b:1", "c"])
    table.replace_partitions(places(spark, "b:1", "b:1"), "id", ["b:1", "c"])
    assert_same_rows(table.read(), [("a", 1), ("b:1", 1), ("b:1", 1)])
    assert_same_rows(table.read(["a"]), [("a", 1)])


def test_small_upserts_and_lookups_avoid_full_rewrite_and_scan(spark, workspace):
    table = KeyedTable(workspace.root / "keyed", keys=["id"], max_changes=2)
    base = table.upsert(spark.range(0, 400_000, 1, 1).withColumn("size", lit(0))).parts[
        "base"
    ]
    for size in range(1, 6):
        table.upsert(
            spark.range(1).withColumn("size", lit(size)), clear=spark.range(size + 1)
        )
    assert table.current().parts["base"] == base and len(table.current().parts) <= 3
    assert table.read().count() == 400_000 - 5
    matched_df = table.rows_for(spark.range(1))
    assert sum_plan_metric(matched_df, "Scan", "numOutputRows") < 50_000
    assert_same_rows(matched_df, [(0, 5)])


def test_keyed_table_reads_are_consistent_across_compaction(spark, workspace):
    table = KeyedTable(workspace.root / "keyed", keys=["id"], max_changes=2)
    steps = [
        (
            [("a", 1), ("a", 2), ("b", 1), ("c", 1)],
            [],
            [("a", 1), ("a", 2), ("b", 1), ("c", 1)],
        ),
        ([("a", 3)], ["a", "b"], [("a", 3), ("c", 1)]),
        ([("b", 4), ("b", 4)], ["a"], [("b", 4), ("b", 4), ("c", 1)]),
        ([("d", 5)], ["c"], [("b", 4), ("b", 4), ("d", 5)]),
    ]
    for rows, keys_to_delete, expected in steps:
        table.upsert(
            create_df(spark, "id string, size int", rows),
            clear=places(spark, *keys_to_delete),
        )
        assert_same_rows(table.read(), expected)
    assert list(table.current().parts) == ["base"]


def test_materialized_view_reads_stored_table(spark, workspace):
    materialize(places(spark, "a"), workspace.table("places"), view="stored_places")
    view_df = spark.table("stored_places")
    assert_same_rows(view_df, [("a", 1)])
    assert workspace.root.path in view_df.inputFiles()[0]


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path)}
    with session_conf(spark, allow_core_confs), session_conf(spark, checkpoint_conf):
        checkpointed_df = checkpointed(spark.range(3))
    assert all(str(tmp_path) in file for file in checkpointed_df.inputFiles())
    assert checkpointed_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(mock_spark, "table")
