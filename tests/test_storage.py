"""Tests for staging, warehouse tables, observation storage and scratch directories."""

import math
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rainroute import schemas
from rainroute.runtime import files, scratch
from rainroute.storage.observations import read_observations, write_observations
from rainroute.storage.staging import StagedTable, read_staged, stage_table
from rainroute.storage.warehouse import Warehouse
from tests.builders import make_observations_df, make_response, station, table
from tests.comparing import assert_same_rows

SPARK_ERRORS = (PySparkException, Py4JJavaError)
AIRPORTS = schemas.WAREHOUSE["airports"]
KEY_VALUE_SCHEMA = {"key": "int", "value": "string"}


def create_airports_df(spark, *rows: dict):
    return table(spark, schemas.AIRPORT, rows)


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = replace(
        Warehouse.in_scratch(spark), location=str(tmp_path / "it's a warehouse")
    )
    warehouse.create_tables()
    return warehouse


def test_staged_files_are_plain_headerless_csv(spark, tmp_path):
    stage_table(
        "airports",
        create_airports_df(spark, {"name": 'A "B", C', "faa": " a", "long": -1.5}),
        str(tmp_path),
    )
    assert (
        "".join(part.read_text() for part in tmp_path.glob("*.csv"))
        == '"A ""B"", C", a,,-1.5,,\n'
    )


def test_staging_round_trips_special_strings_and_floats(spark, tmp_path):
    names = [
        '"',
        ",",
        " x ",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "\t",
        "null",
        "\\N",
        "😀",
        "\x00",
        None,
    ]
    rows = [{"name": name} for name in names] + [
        {"elev": value} for value in (math.nan, math.inf, -math.inf, 2.0**-20)
    ]
    airports_df = create_airports_df(spark, *rows)
    assert_same_rows(
        read_staged(
            spark, stage_table("airports", airports_df, str(tmp_path)).paths, AIRPORTS
        ),
        airports_df,
    )


def test_staging_empty_table_preserves_existing_files_and_loads_no_rows(
    spark, tmp_path, warehouse
):
    staging_dir = str(tmp_path / "staged")
    stage_table("airports", create_airports_df(spark, {"faa": "OLD"}), staging_dir)
    staged = stage_table("airports", create_airports_df(spark), staging_dir)
    warehouse.load(staged, "append")
    assert (staged.status, read_staged(spark, [staging_dir], AIRPORTS).count()) == (
        "empty",
        1,
    )
    assert warehouse.read("airports").isEmpty()


def test_append_loads_only_new_files(spark, tmp_path, warehouse):
    staging_dir = str(tmp_path / "staged files")
    for code in ("ONE", "TWO"):
        warehouse.load(
            stage_table(
                "airports",
                create_airports_df(spark, {"faa": code}),
                staging_dir,
                "append",
            ),
            "append",
        )
    assert read_staged(spark, [staging_dir], AIRPORTS).count() == 2
    assert_same_rows(warehouse.read("airports").select("faa"), [("ONE",), ("TWO",)])


def test_quarantines_rows_that_violate_warehouse_schema(spark, tmp_path):
    airports_df = create_airports_df(
        spark, {"faa": "AAA"}, {"faa": "AAA "}, {"faa": "BBB", "elev": 1e39}
    )
    staged = stage_table(
        "airports",
        airports_df,
        str(tmp_path / "staged"),
        quarantine=str(tmp_path / "aside"),
    )
    assert (staged.rows, staged.set_aside) == (1, 2)
    quarantined_df = spark.read.parquet(str(tmp_path / "aside"))
    assert_same_rows(
        quarantined_df.select("faa", "misfit_column"),
        [("AAA ", "faa"), ("BBB", "elev")],
    )


# In each case, the second line of bad.csv is intentionally malformed.
@pytest.mark.parametrize("bad_line", ["B,LONG,,,,", "B,BBB,,high,,", "B,BBB"])
def test_failed_load_commits_no_rows(tmp_path, warehouse, bad_line):
    (tmp_path / "good.csv").write_text("A,AAA,,,,\n")
    (tmp_path / "bad.csv").write_text(f"A,AAA,,,,\n{bad_line}\n")
    with pytest.raises(SPARK_ERRORS):
        warehouse.load(
            StagedTable("airports", [str(tmp_path / "*.csv")], 3, 0), "append"
        )
    assert warehouse.read("airports").isEmpty()


def test_create_tables_preserves_rows_and_drop_tables_removes_them(spark, warehouse):
    warehouse.insert("airports", create_airports_df(spark, {"faa": "AAA"}))
    warehouse.create_tables()
    assert warehouse.read("airports").count() == 1
    warehouse.drop_tables()
    warehouse.drop_tables()
    assert not spark.catalog.tableExists(f"{warehouse.database}.airports")
    warehouse.create_tables()
    assert warehouse.read("airports").isEmpty()


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return a warehouse at the same location with an empty catalog database, simulating a process restart."""
    return replace(
        Warehouse.in_scratch(warehouse.spark, warehouse.by_run),
        location=warehouse.location,
    )


@pytest.mark.parametrize("by_run", [False, True])
def test_tables_missing_from_catalog_can_be_registered_and_dropped(spark, by_run):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    first = Warehouse.in_scratch(session, by_run)
    airports_df = create_airports_df(session, {"faa": "AAA"})
    first.create_tables()
    first.insert(
        "airports",
        airports_df.withColumn("run_id", F.lit(7)) if by_run else airports_df,
    )
    second, third, fourth = (reopen_warehouse(first) for _ in range(3))
    second.create_tables()
    assert second.read("airports").count() == 1
    third.drop_tables()
    fourth.create_tables()
    assert all(fourth.read(name).isEmpty() for name in schemas.WAREHOUSE)


def test_unrelated_directory_at_table_path_is_not_modified(warehouse):
    warehouse.drop_tables()
    unrelated_file = Path(warehouse.location, "dates", "_note")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("mine")
    reopen_warehouse(warehouse).drop_tables()
    with pytest.raises(FileExistsError, match="dates"):
        reopen_warehouse(warehouse).create_tables()
    assert unrelated_file.read_text() == "mine"


def test_recovers_rewrite_interrupted_after_truncation(spark, warehouse, monkeypatch):
    def truncate_and_fail(self, name, rows, mode):
        original_insert(self, name, rows.limit(0), mode)
        raise ConnectionError

    original_insert = Warehouse.insert
    warehouse.insert(
        "airports", create_airports_df(spark, {"faa": "AAA"}, {"faa": "AAA"})
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "insert", truncate_and_fail)
        warehouse.rewrite("airports", warehouse.read("airports").distinct())
    reopened = reopen_warehouse(warehouse)
    reopened.create_tables()
    assert_same_rows(reopened.read("airports").select("faa"), [("AAA",)])


def test_observations_round_trip(spark, tmp_path):
    stations = [station(1, "007", "0.10", None), station(2, "1E5", "T", "M", ll=None)]
    observations_df = make_observations_df(spark, make_response(1, *stations, first=0))
    write_observations(
        make_observations_df(spark, make_response(1, station(3, "OLD", "T"))),
        str(tmp_path),
    )
    write_observations(observations_df, str(tmp_path))
    partition_dirs = {
        path.relative_to(tmp_path).as_posix() for path in tmp_path.glob("*/*")
    }
    assert partition_dirs == {
        f"year={year}/faa={faa}" for year in (2016, 2017) for faa in ("007", "1E5")
    }
    assert_same_rows(read_observations(spark, str(tmp_path)), observations_df)


def test_temporary_folder_cleans_up_only_its_own_directory(spark):
    with scratch.temporary_folder(spark, "outer") as outer:
        with pytest.raises(KeyError), scratch.temporary_folder(spark, "inner") as inner:
            files.write_text(spark, f"{inner}/note", "ü")
            assert files.read_text(spark, f"{inner}/note") == "ü"
            raise KeyError
        assert Path(inner).parent == Path(scratch.get_scratch_root(spark))
        assert (files.exists(spark, inner), files.exists(spark, outer)) == (False, True)


@pytest.mark.parametrize(
    "master", ["yarn", "local-cluster[2,1,1024]", "spark://cluster.invalid:7077"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)
