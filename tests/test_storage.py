from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leadtrail import scratch
from leadtrail.storage.changes import ChangeLog, KindPartitionedLog
from leadtrail.storage.keyed import KeyedTable
from leadtrail.storage.sheets import PublishedSheet
from leadtrail.storage.versions import PublishedTable
from tests.compare import create_df, collect_sorted

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
SCHEMA = "day date, name string, amount bigint"


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = PublishedTable(spark, f"{tmp_path}/with space")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(RuntimeError), table.new_version("table") as version_path:
        spark.range(5).write.parquet(version_path)
        raise RuntimeError("stopped before the commit")
    assert collect_sorted(table.read()) == [(0,), (1,)]
    table.replace(spark.range(1).toDF("other"))
    assert table.read().collect()[0].asDict() == {"other": 0}


def test_keyed_table_inserts_updates_and_deletes_across_snapshots(spark, tmp_path):
    key_cols = ["day", "name"]
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, key_cols, "day", changes_per_snapshot=2
    )
    assert collect_sorted(table.read()) == []

    def merge_amounts(rows, label):
        total_amount = F.sum("amount").alias("amount")
        table.merge(
            create_df(spark, SCHEMA, rows),
            lambda df: df.groupBy(*key_cols).agg(total_amount),
            label,
        )

    merge_amounts(
        [(MONDAY, "a", 1), (MONDAY, None, 2), (TUESDAY, "a", 3), (None, "a", 4)], "one"
    )
    for _ in range(2):
        merge_amounts([(MONDAY, None, 10), (TUESDAY, "b", 20), (None, "a", 30)], "two")
    table.upsert(create_df(spark, SCHEMA, [(MONDAY, "a", 0)]), keep=col("amount") > 0)
    tuesday_df = create_df(spark, SCHEMA, [(TUESDAY, "b", 5), (TUESDAY, "c", 6)])
    table.replace(tuesday_df.select("day"), tuesday_df)
    merge_amounts([(MONDAY, None, 10)], "two")

    assert table.holds("snapshot")
    assert collect_sorted(table.read()) == [
        (None, "a", 34),
        (MONDAY, None, 12),
        (TUESDAY, "b", 5),
        (TUESDAY, "c", 6),
    ]


def test_single_key_upsert_reads_and_compacts_only_its_partition(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, n int", ["id"], changes_per_snapshot=3
    )
    table.upsert(spark.range(1000).withColumn("n", lit(0)))
    monkeypatch.setattr(KeyedTable, "versions", None)
    key_df = spark.range(7, 8)
    for value in range(1, 6):
        table.upsert(key_df.withColumn("n", lit(value)))

    matched_df = table.matching(key_df)
    assert collect_sorted(matched_df) == [(7, 5)]
    (partition,) = {Path(file).parent.name for file in matched_df.inputFiles()}
    assert len(matched_df.inputFiles()) <= 3
    assert {path.name for path in tmp_path.glob("*-snapshot/_part=*")} == {partition}
    assert len(list(tmp_path.glob("v00000001-*/_part=*"))) == table.buckets
    assert table.read().count() == 1000


def test_change_log_compaction_limits_directories_read(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), "id bigint")
    for batch_id in [*range(100), 99]:
        log.append(spark.range(batch_id % 2, 2, numPartitions=1), f"batch-{batch_id}")
    assert collect_sorted(log.read().groupBy("id").count()) == [(0, 50), (1, 100)]
    assert (
        len({Path(file).parent for file in log.read().inputFiles()})
        <= log.changes_per_snapshot
    )


def test_partitioned_log_resumes_from_unpartitioned_log_across_snapshots(
    spark, tmp_path
):
    schema = "kind string, name string"
    batch_df = create_df(spark, schema, [("a", "x"), ("a", "x"), ("b", None)])
    ChangeLog(spark, str(tmp_path), schema).append(batch_df, "batch-0")
    log = KindPartitionedLog(spark, str(tmp_path), schema, changes_per_snapshot=2)
    for batch_id in range(4):
        log.append(batch_df, f"batch-{batch_id}")
        assert log.last_change_has_rows()
    log.append(batch_df.limit(0), "batch-4")
    assert log.holds("snapshot") and not log.last_change_has_rows()
    assert collect_sorted(log.read_kind("a")) == [("a", "x")] * 8
    assert collect_sorted(log.read_kind("b")) == [("b", None)] * 4
    assert collect_sorted(log.read_kind("c")) == []


def test_paginated_sheet_round_trips_arbitrary_text(spark, tmp_path):
    # Synthetic strings that CSV writers and readers are known to corrupt.
    texts = [
        "",
        None,
        " ",
        "a,b",
        '"',
        '""x',
        "\\",
        '\\"',
        "\n",
        "a\r",
        "\r\nb",
        "#x",
        "\t",
    ]
    texts += ["null", "\N{ZERO WIDTH NO-BREAK SPACE}x", "\N{ROCKET}", "x" * 5000]
    rows = [(row_no, text, text) for row_no, text in enumerate(texts, start=1)]
    sheet = PublishedSheet(spark, str(tmp_path))
    sheet.replace(
        create_df(
            spark, "row_no bigint, stale string", [(n, "x") for n in range(1, 40)]
        )
    )
    sheet.replace(
        create_df(spark, "row_no bigint, `A (%)` string, B string", rows),
        lines_per_page=5,
    )
    assert collect_sorted(sheet.read_cells()) == [
        (row_no, col_no, header, text or "")
        for row_no, text, _ in rows
        for col_no, header in [(1, "A (%)"), (2, "B")]
    ]


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_dir(
        spark, "test"
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(cluster_session)
