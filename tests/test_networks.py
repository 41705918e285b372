"""Tests for the forward passes, gradients and distributed training of the LSTM and recursive networks."""

import tracemalloc
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam

from moodline.models.averaging import TrainingConfig, train_by_averaging
from moodline.models.lstm import Lstm
from moodline.models.recursive import Forest, RecursiveNetwork


def numeric_gradient(loss, weights):
    steps = np.eye(len(weights)) * 1e-6
    return [(loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps]


@pytest.mark.parametrize("pauses", [(), (1, 3)])
def test_lstm_gradient(pauses):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(Lstm(3, 2).flat))
    steps = [rng.normal(size=(n_texts, 3)) for n_texts in (3, 3, 2, 1)]
    is_positive = np.array([True, False, True])

    def compute_losses(network, input_steps):
        p_positive = network.probabilities(map(network.read, input_steps), 3)
        return -np.log(np.where(is_positive, p_positive, 1 - p_positive))

    def loss(flat_weights):
        network = Lstm(3, 2, flat_weights)
        prefix_losses = (
            compute_losses(network, steps[:end])[: len(steps[end])].sum()
            for end in pauses
        )
        return (compute_losses(network, steps).sum() + sum(prefix_losses)) / 3

    gradient = Lstm(3, 2, weights).gradient(steps, is_positive, pauses)
    assert gradient == pytest.approx(numeric_gradient(loss, weights), abs=1e-7)


@pytest.mark.parametrize("units", [256, 150, 197])
def test_lstm_gradient_with_large_hidden_size(units):
    rng = np.random.default_rng(3)
    weights, direction = rng.normal(0, 0.1, (2, len(Lstm(3, units).flat)))
    steps = [rng.normal(size=(n_texts, 3)) for n_texts in (3, 3, 2, 1, 1)]
    is_positive = np.array([True, False, True])

    def loss(step_size):
        network = Lstm(3, units, weights + step_size * direction)
        p_positive = network.probabilities(map(network.read, steps), 3)
        return -np.log(np.where(is_positive, p_positive, 1 - p_positive)).mean()

    gradient = Lstm(3, units, weights).gradient(steps, is_positive)
    assert [gradient @ direction] == pytest.approx(
        numeric_gradient(loss, np.zeros(1)), abs=1e-7
    )


def test_lstm_gradient_projects_repeated_words_once(monkeypatch):
    rng = np.random.default_rng(4)
    network = Lstm(3, 2, rng.normal(size=len(Lstm(3, 2).flat)))
    embeddings = rng.normal(size=(4, 3))
    steps = [rng.integers(4, size=n_texts) for n_texts in (3, 3, 3, 2, 1)]
    is_positive = np.array([True, False, True])
    expected = network.gradient([embeddings[step] for step in steps], is_positive, (2,))

    monkeypatch.setattr(network, "read", Mock(wraps=network.read))
    assert network.gradient(steps, is_positive, (2,), embeddings) == pytest.approx(
        expected, abs=1e-12
    )
    assert [len(call.args[0]) for call in network.read.call_args_list] == [4]


def test_lstm_scores_each_sequence_at_its_final_timestep():
    rng = np.random.default_rng(1)
    network = Lstm(3, 2, rng.normal(size=len(Lstm(3, 2).flat)))
    steps = [network.read(rng.normal(size=(n_texts, 3))) for n_texts in (2, 2, 1, 1)]
    unbatched = network.probabilities([step[1:] for step in steps[:2]], 1)
    assert network.probabilities(steps, 2)[1] == pytest.approx(unbatched[0])


def test_lstm_inference_does_not_copy_gates():
    network = Lstm.initial(3, 256, horizon=256, seed=0)
    projected = network.read(np.ones((256, 3), np.float32))
    tracemalloc.start()
    try:
        network.probabilities([projected] * 4, len(projected))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * projected.nbytes


def test_lstm_first_timestep_skips_recurrent_weights():
    rng = np.random.default_rng(5)
    network = Lstm(3, 2, rng.normal(size=len(Lstm(3, 2).flat)))
    projected = network.read(rng.normal(size=(4, 3)))
    input_gate, _, output_gate = np.hsplit(1 / (1 + np.exp(-projected[:, :6])), 3)
    logits = (
        output_gate * np.tanh(input_gate * np.tanh(projected[:, 6:]))
    ) @ network.output + network.output_bias
    network.recurrent[:] = np.nan
    assert network.probabilities([projected], 4) == pytest.approx(
        1 / (1 + np.exp(-logits))
    )


def test_recursive_gradient():
    rng = np.random.default_rng(2)
    weights = rng.normal(size=len(RecursiveNetwork(3, 4).flat))
    # Two phrases and one of the three sentences are empty.
    levels = [
        (np.array([0, 0, 2, 3, 3]), 5),
        (np.array([0, 0, 1, 2, 2]), 3),
        (np.array([0, 0, 2]), 3),
    ]
    forest = Forest(rng.normal(size=(4, 3)), np.array([0, 1, 1, 2, 3]), levels)
    labels = np.array([4, 2, 0])

    def loss(flat_weights):
        return -np.log(
            RecursiveNetwork(3, 4, flat_weights).probabilities(forest)[range(3), labels]
        ).mean()

    gradient = RecursiveNetwork(3, 4, weights).gradient(forest, labels)
    assert gradient == pytest.approx(numeric_gradient(loss, weights), abs=1e-7)


def test_parameter_averaging_converges_and_is_deterministic_across_cluster_sizes(
    spark, monkeypatch
):
    def compute_gradient(weights, batch):
        return weights - np.float32(batch["value"].to_numpy().mean()), len(batch)

    def train(cores, config):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", cores)
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", cores + 1)
        examples = session.range(4_800, numPartitions=cores).selectExpr(
            "id example_id", "1.9D + id % 3 / 10 AS value"
        )
        return train_by_averaging(
            examples, np.zeros(3, np.float32), compute_gradient, config
        )

    config = TrainingConfig(learning_rate=0.02, batch_size=2, shards=4, rounds=3)
    small = train(2, config)
    large = train(64, config)
    reseeded = train(2, replace(config, seed=1))
    assert small == pytest.approx([2, 2, 2], abs=0.1)
    assert (small == large).all() and (small != reseeded).all()


def test_training_scales_task_count_and_reads_each_example_once(spark):
    reads = spark.sparkContext.accumulator(Counter(), AddingAccumulatorParam(Counter()))

    def count_reads(weights, batch):
        task = TaskContext.get()
        reads.add(Counter({(task.stageId(), task.partitionId()): len(batch)}))
        return np.zeros_like(weights), len(batch)

    train_by_averaging(
        spark.range(60_000).toDF("example_id"),
        np.zeros(3, np.float32),
        count_reads,
        TrainingConfig(),
    )
    assert reads.value.total() == 60_000 and max(reads.value.values()) < 4_400
    assert len({shard for _, shard in reads.value}) == 8


@pytest.mark.parametrize(
    ("given", "n_examples", "expected"),
    [
        ({}, 0, (4, 1)),
        ({}, 16_000, (4, 1)),
        ({}, 40_000_000, (200, 50)),
        ({"min_shards": 2}, 100, (2, 1)),
        ({"shards": 10}, 400_000, (10, 10)),
        ({"rounds": 2}, 400_000, (50, 2)),
        ({"shards": 3, "rounds": 2}, 400_000, (3, 2)),
    ],
)
def test_training_config_derives_only_unset_values(given, n_examples, expected):
    config = TrainingConfig(**given).sized_for(n_examples)
    assert (config.shards, config.rounds) == expected
