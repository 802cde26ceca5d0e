"""Tests for CSV ingestion, the table store and scratch folders. Malformed records are synthetic."""

import csv
import random
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from jobgauge.sources import csv_export, files
from jobgauge.sources.csv_export import read_raw_csv
from jobgauge.sources.scratch import (
    materialize,
    materialized,
    release,
    create_scratch_folder,
    short_lived_scratch,
)
from jobgauge.sources.store import TableStore
from jobgauge.sources.tables import open_tables, write_tables
from tests.samples import tuples

RECORDS = """a,b,c
1,"x ""q"" y",z
2,"two
lines, one field",back\\
3,short

4,too,many,fields
5,"",
#6, n/a ,NaN
a,b,c
"""


@pytest.fixture
def session(spark):
    """Return a session that reads files in input splits of only a few lines."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "40")
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    return session


def in_source_order(raw_df) -> list[tuple]:
    return [row[1:] for row in tuples(raw_df)]


def test_csv_reads_well_formed_records_as_strings(session, tmp_path):
    (tmp_path / "export.csv").write_text(RECORDS)
    raw_df = read_raw_csv(session, str(tmp_path / "export.csv"))
    assert raw_df.columns == ["source_order", "a", "b", "c"]
    assert in_source_order(raw_df) == [
        ("1", 'x "q" y', "z"),
        ("2", "two\nlines, one field", "back\\"),
        ("5", None, None),
        ("#6", " n/a ", "NaN"),
        ("a", "b", "c"),
    ]
    assert raw_df.count() == len(raw_df.select("a").collect()) == 5


def test_random_records_round_trip_through_csv(session, tmp_path):
    rng = random.Random(0)
    tokens = [
        *"\",\n\\ \t#'a",
        "\0",
        "\xe9",
        "\N{LINE SEPARATOR}",
        "\N{GRINNING FACE}",
        "null",
    ]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(num_fields)]
        for num_fields in rng.choices([1, 2, 3, 3, 3, 4], k=5000)
    ]
    with (tmp_path / "export.csv").open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([["a", "b", "c"], *records])
    expected = [
        tuple(field or None for field in record)
        for record in records
        if len(record) == 3
    ]
    assert in_source_order(read_raw_csv(session, str(tmp_path))) == expected


@pytest.mark.parametrize("multiline", [True, False])
def test_source_order_follows_file_names_and_splits(session, tmp_path, multiline):
    ids_by_file = {
        "b.csv": range(10, 2000),
        "c c.csv": range(2000, 2100),
        "a.csv": range(10),
    }
    for name, ids in ids_by_file.items():
        (tmp_path / name).write_text("n;odd name.\n" + "".join(f"{n};x\n" for n in ids))
    raw_df = read_raw_csv(session, str(tmp_path), multiline=multiline, sep=";")
    assert in_source_order(raw_df) == [(str(n), "x") for n in range(2100)]
    assert raw_df.select("source_order").distinct().count() == 2100


def test_handles_bom_crlf_unescaped_quotes_and_fields_spanning_splits(
    session, tmp_path
):
    long_field = "looks,like\na,record\n" * 20
    text = f'x,y\r\n1,5" pipe\r\n2,"{long_field}"\r\n3,last'
    (tmp_path / "a.csv").write_bytes(text.encode("utf-8-sig"))
    (tmp_path / "b.csv").write_text("x,y\n4,z\n")
    raw_df = read_raw_csv(session, str(tmp_path))
    assert raw_df.columns == ["source_order", "x", "y"]
    assert in_source_order(raw_df) == [
        ("1", '5" pipe'),
        ("2", long_field),
        ("3", "last"),
        ("4", "z"),
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_skips_only_the_record_with_too_many_fields(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_text("x,y\n1,a\n" + "z," * 25_000 + "z\n2,b\n")
    raw_df = read_raw_csv(spark, str(tmp_path), multiline=multiline)
    assert in_source_order(raw_df) == [("1", "a"), ("2", "b")]


@pytest.mark.parametrize(
    "content", [b'x,y\r\n1,"a\r\nb"\r\n', b'\nx,y\n1,"a\nb"\n', b'x,y\r1,"a\rb"\r']
)
def test_normalizes_line_endings_and_ignores_leading_blank_line(
    spark, tmp_path, content
):
    (tmp_path / "a.csv").write_bytes(content)
    assert in_source_order(read_raw_csv(spark, str(tmp_path))) == [("1", "a\nb")]


def test_exceeding_split_limit_raises_instead_of_misordering_rows(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_export, "SPLIT_NUMBERS", 4)
    (tmp_path / "a.csv").write_text("x,y\n" + "1,2\n" * 100)
    with pytest.raises(PySparkException, match="Too many splits"):
        read_raw_csv(session, str(tmp_path), multiline=False).collect()


def test_rejects_files_with_mismatched_headers(session, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n4,3\n")
    with pytest.raises((Py4JJavaError, PySparkException), match="header"):
        read_raw_csv(session, str(tmp_path)).collect()


@pytest.mark.parametrize("name", ["missing.csv", "*.csv", "."])
def test_missing_export_raises_file_not_found(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match="No CSV export"):
        read_raw_csv(spark, str(tmp_path / name))


def test_missing_tables_raise_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No warehouse"):
        open_tables(spark, str(tmp_path))
    write_tables(spark, {"a": spark.range(1)}, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="lack: b"):
        open_tables(spark, str(tmp_path), "a", "b")


def test_changes_are_visible_only_after_publish_and_old_snapshots_stay_readable(
    spark, tmp_path
):
    folder = str(tmp_path)
    old_df = write_tables(spark, {"a": spark.range(1), "b": spark.range(1)}, folder)[
        "a"
    ]
    store = TableStore(spark, folder)
    store.replace("a", spark.range(2))
    store.append("b", spark.range(2))
    assert [df.count() for df in open_tables(spark, folder).values()] == [1, 1]
    store.publish()
    assert [df.count() for df in open_tables(spark, folder).values()] == [2, 3]
    assert old_df.count() == 1
    (superseded,) = store.superseded_folders()
    assert all(superseded in file for file in old_df.inputFiles())


def test_second_concurrent_writer_fails_to_publish(spark, tmp_path):
    first = TableStore(spark, str(tmp_path))
    second = TableStore(spark, str(tmp_path))
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()


def test_replace_keys_rewrites_only_files_with_matching_keys(spark, tmp_path):
    df = spark.range(40, numPartitions=4).selectExpr("'old' AS state", "id DIV 2 AS id")
    store = write_tables(spark, {"t": df}, str(tmp_path / "with space"))
    files_before = set(store["t"].inputFiles())
    keys_df = spark.createDataFrame([(0,), (1,), (99,)], "id bigint")
    store.replace_keys(
        "t", keys_df, keys_df.where("id > 0").selectExpr("id", "'new' AS state")
    )
    assert len(files_before & set(store["t"].inputFiles())) == 3
    assert tuples(store["t"]) == [
        ("new", 1),
        ("new", 99),
        *(("old", n // 2) for n in range(4, 40)),
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = materialize(session.range(3))
    assert tuples(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        file.startswith(tmp_path.as_uri()) for file in materialized_df.inputFiles()
    )


def test_short_lived_scratch_removes_only_its_own_folders(spark, tmp_path):
    outer_folder = create_scratch_folder(spark)
    with short_lived_scratch(spark):
        scoped_folder = create_scratch_folder(spark)
    files.remove_temporary_folder(spark, str(tmp_path))
    assert not files.exists(spark, scoped_folder)
    assert files.exists(spark, outer_folder) and tmp_path.exists()


def test_materialized_job_cleans_up_intermediate_results(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    result_df = materialized(lambda df: materialize(materialize(df).distinct()))(
        session.range(2)
    )
    assert tuples(result_df) == [(0,), (1,)] and len(list(tmp_path.iterdir())) == 1
    release(result_df.select("id"), session.read.parquet(*result_df.inputFiles()))
    assert result_df.count() == 2
    release(result_df)
    assert not list(tmp_path.iterdir())
    assert (
        session.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_scratch_folder_on_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)
