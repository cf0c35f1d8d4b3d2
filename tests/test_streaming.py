"""Tests for streaming jobs using handcrafted micro-batches. Each batch restarts from the checkpoint."""

import math
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest

from rainroute import schemas
from rainroute.plans.episode_store import EpisodeStore
from rainroute.streaming.running import catch_up, start
from tests import builders
from tests.builders import day, write_parquet
from tests.comparing import assert_same_rows


class StreamInputWriter:
    def __init__(self, spark, folder: Path, schema: schemas.Schema):
        folder.mkdir()
        self._paths = (folder / f"{number}.parquet" for number in count())
        self._schema = schema
        self.stream = spark.readStream.schema(schemas.to_ddl(schema)).parquet(
            str(folder)
        )

    def put(self, *rows: dict) -> None:
        write_parquet(next(self._paths), self._schema, rows)


@pytest.fixture
def flights(spark, tmp_path) -> StreamInputWriter:
    return StreamInputWriter(spark, tmp_path / "flights", schemas.FLIGHT)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def send(spark, flights, tmp_path):
    def run_batch(job, *rows: dict, input_writer: StreamInputWriter = flights) -> None:
        input_writer.put(*rows)
        catch_up(spark, job, str(tmp_path / "checkpoint"))

    return run_batch


def record_cancellations(
    spark, store: EpisodeStore, *cancellations: tuple[str, datetime]
) -> None:
    schema = {"origin": "string", "time": "timestamp_ntz"}
    cancellations_df = builders.table(spark, schema, list(cancellations))
    store.update(
        cancellations_df.selectExpr(
            "*", "1L AS cancellations", "array('XA') AS carriers"
        )
    )


def test_extending_episode_across_months_preserves_closed_episodes(spark, output):
    store = EpisodeStore(spark, output, gap=timedelta(days=20))
    january = datetime(2017, 1, 31)
    february = datetime(2017, 2, 1)
    event_times = [datetime(2017, 2, 20), datetime(2017, 3, 12), datetime(2017, 4, 1)]
    record_cancellations(
        spark,
        store,
        ("AAA", january),
        ("AAA", february),
        *(("BBB", time) for time in event_times[:-1]),
    )
    for _ in range(2):
        record_cancellations(spark, store, ("BBB", event_times[-1]))
        expected = [
            ("AAA", january, february, 2, 1),
            ("BBB", event_times[0], event_times[-1], 3, 1),
        ]
        assert_same_rows(store.episodes.read(), expected)


def test_update_does_not_rescan_minute_totals_for_closed_months(spark, output):
    store = EpisodeStore(spark, output)
    january = datetime(2017, 1, 5)
    july = datetime(2017, 7, 5)
    record_cancellations(spark, store, ("AAA", january))
    (minute_totals_file,) = Path(output, "minutes").rglob("*.parquet")
    minute_totals_file.write_text("corrupted on purpose: reading this would fail")
    record_cancellations(spark, store, ("AAA", july))
    assert_same_rows(
        store.episodes.read(),
        [("AAA", january, january, 1, 1), ("AAA", july, july, 1, 1)],
    )
