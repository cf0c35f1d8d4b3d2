"""Tests for running a corpus query from the command line."""

from rainroute.llm import __main__ as command_line
from tests.llm.corpus import make_documents_df


def test_cli_writes_query_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "open_session", lambda: spark)
    make_documents_df(spark, [(1, "All rights reserved.")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    command_line.main(
        [
            "license_findings",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "findings"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "findings")).first().labels == "reserved"
