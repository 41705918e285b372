"""Distributed neural network training by parameter averaging.

Each epoch hash-partitions the examples by id into rounds and shards. In a round, every task trains
a replica of the weights on minibatches from its shard, and Spark averages the replicas, weighted by the
number of examples each processed. The config and the example count fully determine this, so every cluster
produces the same weights. Only the fixed-size weights are broadcast and collected. A task depends
only on its shard and those weights, so a failed task can safely be retried.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.sources.scratch import materialize, materialize_partitioned

# Maps (weights, minibatch) to the gradient and the number of examples that contributed to it.
GradientFn = Callable[[np.ndarray, pa.RecordBatch], tuple[np.ndarray | None, int]]

_MOMENTUM_DECAY, _ENERGY_DECAY = 0.9, 0.999
_REPLICA_COLUMNS = ["piece", "shard", "read", "weights"]


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and hyperparameters for Adam with L2 regularization and element-wise gradient clipping."""

    units: int = 256
    learning_rate: float = 5e-3
    l2: float = 1e-5
    gradient_limit: float = 1.0
    batch_size: int = 8
    epochs: int = 1
    # The number of replicas trained in parallel, and of averaging rounds per epoch. If unset, they
    # scale with the data so that a replica processes at most about ``shard_examples`` per round.
    shards: int | None = None
    rounds: int | None = None
    seed: int = 0
    min_shards: int = 4
    shard_examples: int = 4_000

    def sized_for(self, n_examples: int) -> TrainingConfig:
        """Return a config with ``shards`` and ``rounds`` set. Both scale equally, as more replicas alone add no steps."""
        n_tasks = max(math.ceil(n_examples / self.shard_examples), 1)
        parallelism = (
            n_tasks / self.rounds
            if self.rounds
            else math.sqrt(n_tasks * self.min_shards)
        )
        n_shards = self.shards or max(math.ceil(parallelism), self.min_shards)
        return replace(
            self, shards=n_shards, rounds=self.rounds or math.ceil(n_tasks / n_shards)
        )


def train_by_averaging(
    examples: DataFrame,
    weights: np.ndarray,
    gradient_fn: GradientFn,
    config: TrainingConfig,
) -> np.ndarray:
    """Train by parameter averaging and return the final weights. Each example must have a unique ``example_id``."""
    examples = materialize(examples)
    config = config.sized_for(examples.count())
    for epoch in range(config.epochs):
        example_hash = F.xxhash64("example_id", F.lit(config.seed), F.lit(epoch))
        assigned_df = examples.withColumn(
            "round_no", F.pmod(F.shiftright(example_hash, 16), F.lit(config.rounds))
        )
        if config.rounds > 1:
            assigned_df = materialize_partitioned(assigned_df, "round_no")
        shard_id = F.pmod(example_hash, F.lit(config.shards)).cast("int")
        for round_no in range(config.rounds):
            sharded_df = assigned_df.filter(
                F.col("round_no") == round_no
            ).repartitionById(config.shards, shard_id)
            weights = _train_and_average(
                sharded_df.sortWithinPartitions(example_hash),
                weights,
                gradient_fn,
                config,
            )
    return weights


def _train_and_average(
    sharded_df: DataFrame,
    weights: np.ndarray,
    gradient_fn: GradientFn,
    config: TrainingConfig,
) -> np.ndarray:
    """Train one replica per shard and return their weighted average.

    Weights are averaged in as many chunks as there are shards, so each group is the size of one replica.
    """
    broadcast_weights = sharded_df.sparkSession.sparkContext.broadcast(weights)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = broadcast_weights.value.copy()
        shard_id = TaskContext.get().partitionId()
        if n_examples := _run_adam_steps(
            replica,
            (
                gradient_fn(replica, batch)
                for batch in _iter_minibatches(batches, config.batch_size)
            ),
            config,
        ):
            for chunk_id, chunk in enumerate(np.array_split(replica, config.shards)):
                yield pa.record_batch(
                    [[chunk_id], [shard_id], [n_examples], [chunk.tobytes()]],
                    _REPLICA_COLUMNS,
                )

    def average_replicas(replicas: pa.Table) -> pa.Table:
        replicas = replicas.sort_by("shard")
        chunks = [
            np.frombuffer(chunk, np.float32)
            for chunk in replicas["weights"].to_pylist()
        ]
        mean = np.average(chunks, axis=0, weights=replicas["read"].to_numpy()).astype(
            np.float32
        )
        return pa.table({"piece": replicas["piece"][:1], "weights": [mean.tobytes()]})

    replicas_df = sharded_df.mapInArrow(
        train_shard, "piece long, shard long, read long, weights binary"
    )
    means = (
        replicas_df.groupBy("piece")
        .applyInArrow(average_replicas, "piece long, weights binary")
        .toArrow()
        .sort_by("piece")
    )
    broadcast_weights.unpersist()
    return (
        np.frombuffer(b"".join(means["weights"].to_pylist()), np.float32)
        if len(means)
        else weights
    )


def _iter_minibatches(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield minibatches of ``batch_size`` rows regardless of Spark's batch boundaries. The last may be smaller."""
    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer:
        yield buffer


def _run_adam_steps(
    weights: np.ndarray,
    gradients: Iterator[tuple[np.ndarray | None, int]],
    config: TrainingConfig,
) -> int:
    """Apply one in-place Adam update per minibatch and return the number of examples processed."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    n_examples = 0
    for step, (raw_grad, batch_size) in enumerate(
        (result for result in gradients if result[1]), start=1
    ):
        grad = (
            raw_grad.clip(-config.gradient_limit, config.gradient_limit)
            + config.l2 * weights
        )
        first_moment += (1 - _MOMENTUM_DECAY) * (grad - first_moment)
        second_moment += (1 - _ENERGY_DECAY) * (grad * grad - second_moment)
        scale = np.sqrt(second_moment / (1 - _ENERGY_DECAY**step)) + 1e-8
        weights -= (
            config.learning_rate * first_moment / (1 - _MOMENTUM_DECAY**step) / scale
        )
        n_examples += batch_size
    return n_examples
