"""Tests for text sources, CSV exports, versioned tables and the shared folder."""

import gzip
import itertools
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, inline

from tests.support import assert_same_rows
from vicinage.plans.ingest import scan_delimited
from vicinage.session import session_settings
from vicinage.sources.folders import shared_folder
from vicinage.sources.reports import read_results_csv, write_results_csv
from vicinage.sources.small import as_literal, collect_small, create_local_table
from vicinage.sources.stored import VersionedTable, load, overwrite_table
from vicinage.sources.text import read_numbered_lines

PAIRS_SCHEMA = "name string, value int"


def test_ragged_lines_keep_empty_fields_and_pad_with_nulls(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbf0,1,2,3,4,price\r\n\n,,,"a,b", 5,,7,8,\rx'
    )
    (tmp_path / "b.csv").write_text(
        ",".join(map(str, range(16))) + ",é,\n", encoding="utf-8"
    )
    assert_same_rows(
        scan_delimited(spark, str(tmp_path)).collect(),
        [
            (6, "price", *[None] * 7),
            (1, *[None] * 8),
            (10, " 5", "", "", *[None] * 5),
            (1, *[None] * 8),
            (18, "5", "6", "9", "10", "11", "12", "13", "14"),
        ],
    )


@pytest.mark.parametrize("split_bytes", ["64", "1m"])
def test_line_ids_are_sequential_across_files_for_any_split_size(
    spark, tmp_path, split_bytes
):
    texts = ["", "same", "same", *(f"line {i}" * (i % 30) for i in range(57))]
    (tmp_path / "1.csv").write_text("\n".join(texts[:40]) + "\n")
    (tmp_path / "2.csv").write_text("")
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress("\n".join(texts[40:]).encode()))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines_df = read_numbered_lines(spark, str(tmp_path)).select(
            "line_id", "line_text"
        )
        assert sorted(lines_df.collect()) == list(enumerate(texts, 1))


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    # Synthetic edge cases: every short combination of special characters.
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "\ufeff",
        "\u2028",
        "é🚗",
        "a",
        "",
    ]
    texts = [
        None,
        "null",
        "\\N",
        "x" * 70000,
        *map("".join, itertools.product(tokens, repeat=3)),
    ]
    rows = [(text, i, text, i / 7, text) for i, text in enumerate(texts)]
    df = create_local_table(
        spark, rows, "a string, id bigint, b string, x double, c string"
    )
    write_results_csv(df, ["A", "Id", "B", "X", "C"], str(tmp_path))
    expected = [(a or None, i, b or None, x, c or None) for a, i, b, x, c in rows]
    actual = read_results_csv(spark, str(tmp_path), df.schema).collect()
    assert sorted(actual, key=lambda row: row.id) == expected


def test_csv_export_is_superseded_unless_header_is_invalid(spark, tmp_path):
    for value in (1, 2):
        write_results_csv(
            create_local_table(spark, [("a", value)], PAIRS_SCHEMA),
            ["Name", "A B"],
            str(tmp_path),
        )
    with pytest.raises(ValueError, match="1 names for 2 columns"):
        write_results_csv(
            create_local_table(spark, [("a", 3)], PAIRS_SCHEMA), ["Name"], str(tmp_path)
        )
    versions = [file.read_text() for file in sorted(tmp_path.glob("*/*.csv"))]
    assert versions == ["Name,A B\na,1\n", "Name,A B\na,2\n"]
    assert read_results_csv(spark, str(tmp_path), PAIRS_SCHEMA).collect() == [("a", 2)]


def test_overwrite_is_atomic_and_retains_previous_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load(spark, str(tmp_path))
    first_df = overwrite_table(spark.range(3), str(tmp_path))
    with pytest.raises(PySparkException):
        overwrite_table(
            spark.range(100).filter(assert_true(col("id") < 90).isNull()), str(tmp_path)
        )
    assert load(spark, str(tmp_path)).count() == 3
    overwrite_table(first_df.union(first_df), str(tmp_path))
    assert (first_df.count(), load(spark, str(tmp_path)).count()) == (3, 6)


def test_rewriting_a_version_supersedes_its_earlier_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA, key=["name"])
    table.add(create_local_table(spark, [("a", 0), ("b", 0)], PAIRS_SCHEMA), 0)
    for name in "abc":
        files_before = set(tmp_path.glob("*/*"))
        table.add(create_local_table(spark, [(name, 1)], PAIRS_SCHEMA), 1)
        assert files_before < set(tmp_path.glob("*/*"))
    assert sorted(table.read().collect()) == [("a", 0), ("b", 0), ("c", 1)]


def test_overwrite_rejects_paths_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    spark.range(5).write.parquet(str(tmp_path / "input"))
    for path in (tmp_path, tmp_path / "notes.txt", tmp_path / "input"):
        with pytest.raises(ValueError, match="something other"):
            overwrite_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"
    assert spark.read.parquet(str(tmp_path / "input")).count() == 5


def test_keyed_table_keeps_latest_row_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(VersionedTable, "MAX_CHANGES", 2)
    table = VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA, key=["name"])
    expected = {}
    assert not table.exists() and table.read().collect() == []
    for version, name in enumerate(["a", None, "a", "b", None, "c", "a"]):
        table.add(create_local_table(spark, [(name, version)], PAIRS_SCHEMA))
        assert_same_rows(table.read(before=version).collect(), expected.items())
        expected[name] = version
    assert_same_rows(table.read().collect(), expected.items())
    assert len(list(tmp_path.glob("*-whole"))) == 2


def test_appends_are_compacted_into_fewer_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(VersionedTable, "MAX_CHANGES", 3)
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for version in [*range(12), 11, 12]:
        table.add(spark.range(version, version + 1, numPartitions=1), version)
    assert sorted(row.id for row in table.read().collect()) == list(range(13))
    folders = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert folders == {
        "0000000008-whole",
        "0000000011.0001-since-9",
        "0000000012-changes",
    }


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(3))
    failing_df = spark.range(100).filter(assert_true(col("id") < 90).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert table.read().count() == 3
    table.add(spark.range(2))
    assert table.read().count() == 5


def test_collect_small_raises_above_row_limit(spark):
    assert len(collect_small(spark.range(3), limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_small(spark.range(4), limit=3)


def test_as_literal_preserves_values_exactly(spark):
    rows = [
        (2**62 + 1, 'it\'s \\ "é"', [0.1 + 0.2, 5e-324, -1.7e308]),
        (None, None, None),
    ]
    literal = as_literal(
        create_local_table(spark, rows, "id bigint, name string, values array<double>")
    )
    assert spark.range(1).select(inline(literal)).collect() == rows


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        checkpoint_dirs = []
        context = SimpleNamespace(
            master="yarn",
            setCheckpointDir=checkpoint_dirs.append,
            getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))
