"""Test catalog queries against their reference SQL on realistic, edge-case, empty and extreme-value datasets."""

import re
import shutil
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from rainroute import catalog, expected_sql
from tests.comparing import assert_matches_sql, expected_records, sort_rows

QUERIES = catalog.queries()
NUMERIC_MODULES = r"(operators|audits|analysis|models)\.queries"
DATASET_KINDS = ("sample", "awkward", "empty", "extreme")


def _cases() -> list[tuple[str, str]]:
    """Return (query, dataset kind) pairs, using extreme values only for queries that do arithmetic or downcast."""
    return [
        (name, kind)
        for name, query in QUERIES.items()
        for kind in DATASET_KINDS
        if expected_sql.exists(name)
        and (
            kind != "extreme"
            or name == "rerun_with_empty_window"
            or re.search(NUMERIC_MODULES, query.__module__)
        )
    ]


@pytest.fixture(scope="module")
def comparisons(request, spark) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons in a thread pool, since a single small query leaves most cores idle."""

    def compare(name: str, folder: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark.newSession(), folder),
            folder,
            expected_sql.statement(name),
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    folders = {
        kind: request.getfixturevalue(f"{kind}_folder") for kind in DATASET_KINDS
    }
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["kind"]): pool.submit(
            compare, case["name"], folders[case["kind"]]
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "kind"), _cases())
def test_query_matches_reference_sql(comparisons, name, kind):
    comparisons[name, kind].result()


def test_manually_edited_csv_ingestion_matches_reference_sql(
    spark, sample_folder, tmp_path
):
    shutil.copyfile(
        f"{sample_folder}/edited_csv_lines.parquet",
        tmp_path / "flight_csv_lines.parquet",
    )
    for name in ("ingest_flight_csv", "audit_flight_files"):
        assert_matches_sql(
            QUERIES[name](spark, str(tmp_path)),
            str(tmp_path),
            expected_sql.statement(name),
        )


def test_preview_returns_five_distinct_clean_flights(spark, sample_folder):
    rows = set(sort_rows(QUERIES["preview_flights"](spark, sample_folder)))
    assert len(rows) == 5
    assert rows <= {
        tuple(row.values()) for row in expected_records(sample_folder, "clean_flights")
    }


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in QUERIES.values())
