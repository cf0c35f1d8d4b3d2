"""Replay a directory of input tables through the streaming jobs in batches. Each job returns its target table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rainroute.dataset import Dataset
from rainroute.plans.episode_store import EpisodeStore
from rainroute.plans.fact_store import FactStore, RainStore
from rainroute.runtime.scratch import new_scratch_path
from rainroute.schemas import FLIGHT, to_ddl
from rainroute.streaming.running import replay
