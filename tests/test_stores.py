"""Tests for versioned tables, keyed tables and scratch storage."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.builders import at
from tillflow.scratch import ScratchTable, create_scratch_folder, scratch_scope
from tillflow.session import override_setting
from tillflow.sources.keyed import KeyedTable
from tillflow.sources.versioned import (
    Part,
    VersionedTable,
    compact_small_parts,
    parquet_writer,
)


def test_reads_only_committed_versions_and_retains_old_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version = table.replace(spark.range(3))
    table.replace(spark.range(5))
    table.write_part(spark.range(9), parquet_writer())
    assert (table.read().count(), table.read(first_version).count()) == (5, 3)
    assert len(table.unused_folders()) == 2
    with pytest.raises(FileExistsError):
        table.commit(first_version)


def test_versions_are_ordered_numerically_across_subdirectories(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    first_version = table.replace(spark.range(1))
    for number in (9, 10, 999, 1000, 10_000):
        table.commit(replace(first_version, number=number))
        assert table.latest().number == number
    (tmp_path / "_versions" / "0000011").mkdir()
    assert table.latest().number == 10_000


@pytest.mark.parametrize(
    "sizes", [[1] * 3000, list(range(3000, 0, -1)), [0, 1, 500] * 1000]
)
def test_compaction_bounds_part_count_and_write_amplification(sizes):
    parts, rewritten_counts = (), []

    def rewrite(input_parts: tuple[Part, ...]) -> Part:
        rewritten_counts.append(sum(part.rows for part in input_parts))
        return Part("folded", rewritten_counts[-1])

    for size in sizes:
        parts = compact_small_parts((*parts, Part("new", size)), rewrite)
        assert len(parts) <= 25
    assert sum(part.rows for part in parts) == sum(sizes)
    assert sum(rewritten_counts) <= 12 * sum(sizes)


def test_keyed_table_matches_reference_dict_across_upserts_and_compactions(
    spark, tmp_path, as_if_huge
):
    schema = "key string, value int"
    table, expected = KeyedTable(spark, str(tmp_path), schema, ["key"]), {}
    steps = [
        (dict.fromkeys([None, *"abcdefghij"], 1), []),
        ({"a": None}, ["a", "b"]),
        ({"k": 3}, [None, "z"]),
        ({}, []),
        (dict.fromkeys("bcdefghlmn", 5), ["k"]),
    ]
    for load_id, (upserts, deleted_keys) in enumerate(steps):
        deletes_df = spark.createDataFrame(
            [(key,) for key in deleted_keys], "key string"
        )
        table.upsert(
            spark.createDataFrame(list(upserts.items()), schema),
            str(load_id),
            deletes_df,
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        actual = table.read().collect()
        assert len(actual) == len(expected) and dict(actual) == expected
    table.upsert(spark.createDataFrame([("a", 9)], schema), load="1")
    assert dict(table.read().collect()) == expected


def test_time_keyed_table_files_have_non_overlapping_ranges(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "time timestamp, n bigint", ["time", "n"])
    time_col = lit(at("2024-01-01")) + lit(timedelta(days=1)) * (col("id") % 200)
    with override_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        table.upsert(spark.range(4000).select(time_col, "id").toDF("time", "n"), "load")
    rows_by_file = (
        VersionedTable(spark, str(tmp_path)).read().groupBy("_metadata.file_name")
    )
    ranges = sorted(
        row[1:] for row in rows_by_file.agg(F.min("time"), F.max("time")).collect()
    )
    assert len(ranges) > 4 and all(
        prev[1] <= curr[0] for prev, curr in zip(ranges, ranges[1:])
    )


def test_scratch_table_removes_only_its_own_folder(spark):
    sibling_folder = Path(urlsplit(create_scratch_folder(spark)).path)
    with ScratchTable(spark.range(3)) as df:
        file = Path(urlsplit(df.inputFiles()[0]).path)
        assert file.exists() and sibling_folder.parent in file.parents
    assert sibling_folder.exists() and not file.exists()


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    unscoped_folder = Path(urlsplit(create_scratch_folder(spark)).path)
    with scratch_scope():
        scoped_folder = Path(urlsplit(create_scratch_folder(spark)).path)
        assert scoped_folder.exists()
    assert unscoped_folder.exists() and not scoped_folder.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
