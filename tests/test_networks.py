from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from clickmill.models import blocks
from clickmill.models.networks import ClickNetwork, FactorizationNetwork, Layer
from clickmill.models.settings import FoldPlan, ModelSpec, TrainingSettings
from clickmill.sources.buffers import to_list_array, pack_rows, unpack_rows
from clickmill.spec import FeatureSpec

SMALL_NETWORK = ClickNetwork(
    numbers=2, categories=3, embedding=2, cross=(7, 2, 3), deep=(4, 3)
)
FOLD_PLAN = FoldPlan(0, 0, 0, 0, 0.0, (0.0, 0.0), (1.0, 1.0))


def make_layers(network, init_fn):
    shapes = network.layer_shapes()
    return {
        name: Layer(init_fn(shape), init_fn(shape[0])) for name, shape in shapes.items()
    }


@pytest.mark.parametrize(
    "network",
    [
        SMALL_NETWORK,
        replace(SMALL_NETWORK, plain=True),
        replace(SMALL_NETWORK, activation="tanh"),
        replace(SMALL_NETWORK, activation="sigmoid", cross=()),
        replace(SMALL_NETWORK, cross_activation="tanh"),
        replace(SMALL_NETWORK, cross_activation="relu", plain=True),
        FactorizationNetwork(numbers=2, categories=3, rank=2),
        FactorizationNetwork(numbers=2, categories=3, rank=0),
    ],
    ids="normalized plain tanh sigmoid cross-tanh cross-relu factorization logistic".split(),
)
def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    layers = make_layers(network, lambda shape: rng.normal(0, 0.4, shape))
    numeric = rng.normal(size=(5, 2))
    embeddings = rng.normal(size=(5, 3, network.token_width))
    logit_grads = rng.normal(size=5)
    layer_grads = make_layers(network, np.zeros)
    embedding_grads = network.forward(layers, numeric, embeddings)[1](
        logit_grads, layer_grads
    )

    params_and_grads = [
        pair for name in layers for pair in zip(layers[name], layer_grads[name])
    ]
    for tensor, grad in [*params_and_grads, (embeddings, embedding_grads)]:
        for index in np.ndindex(tensor.shape):
            original, losses = tensor[index], []
            for epsilon in (1e-6, -1e-6):
                tensor[index] = original + epsilon
                losses.append(
                    logit_grads @ network.forward(layers, numeric, embeddings)[0]
                )
            tensor[index] = original
            assert grad[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, rel=1e-5, abs=1e-6
            )


@pytest.mark.parametrize(("plain", "pooled"), [(True, 52), (False, 1.319950)])
def test_cross_logits_match_worked_example(plain, pooled):
    network = ClickNetwork(0, 2, embedding=2, cross=(1,), plain=plain)
    layers = make_layers(network, np.ones)
    layers["cross1"].bias[:] = 0
    logits, _ = network.cross_logits(layers, np.array([[[1.0], [2.0]], [[3.0], [4.0]]]))
    assert logits.item() == pytest.approx(pooled)


@pytest.mark.parametrize(("activation", "pooled"), [("linear", -4 + 16), ("relu", 16)])
def test_cross_activation_is_applied_before_pooling(activation, pooled):
    network = ClickNetwork(
        0, 2, embedding=2, cross=(1,), plain=True, cross_activation=activation
    )
    layers = make_layers(network, np.ones)
    layers["cross1"].bias[:] = -20
    logits, _ = network.cross_logits(layers, np.array([[[1.0], [2.0]], [[3.0], [4.0]]]))
    assert logits.item() == pooled


@pytest.mark.parametrize("setting", ["activation", "cross_activation"])
def test_rejects_unknown_activation(setting):
    with pytest.raises(ValueError, match="swish"):
        replace(SMALL_NETWORK, **{setting: "swish"})


def test_factorization_machine_uses_field_aware_interactions():
    network = FactorizationNetwork(numbers=0, categories=4, rank=3)
    embeddings = np.random.default_rng(2).normal(size=(1, 4, network.token_width))

    def get_vector(field, other_field):
        return embeddings[0, field, 1:].reshape(3, 3)[(other_field - field - 1) % 4]

    interaction_sum = sum(
        get_vector(f, g) @ get_vector(g, f) for f in range(4) for g in range(f)
    )
    logit, _ = network.forward(
        make_layers(network, np.zeros), np.empty((1, 0)), embeddings
    )
    assert logit.item() == pytest.approx(interaction_sum + embeddings[0, :, 0].sum())


def test_first_adam_step_moves_weights_by_learning_rate_against_mean_gradient():
    settings = TrainingSettings(
        batch_size=3 * blocks.ROWS_PER_CHUNK, learning_rate=0.01
    )
    spec = ModelSpec(
        FeatureSpec("y", ("a", "b"), ("c",)), "factorization", {"rank": 0}, settings
    )
    labels = np.repeat([1, 0, 0], blocks.ROWS_PER_CHUNK)
    numeric = np.column_stack([np.ones_like(labels), 1 - labels]).astype(np.float32)
    rows = pa.table(
        {
            "label": labels,
            "numbers": to_list_array(numeric),
            "slots": to_list_array(labels[:, None]),
        }
    )
    empty_weights = pa.schema(
        {"slot": pa.int64(), "step": pa.int64(), "state": pa.binary()}
    ).empty_table()
    replica = blocks.Replica(spec, FOLD_PLAN, empty_weights, learn=np.array([0, 1]))
    assert (
        replica.train(rows.append_column("step", [np.ones_like(labels)])) == 0.5
    ).all()
    assert replica.layers["linear"].weights[0] == pytest.approx([0.01, -0.01], rel=1e-3)
    token_weights = unpack_rows(pa.chunked_array([replica.token_states()[1]]))[-2:, 0]
    assert token_weights == pytest.approx([-0.01, 0.01], rel=1e-3)


def test_each_slot_is_averaged_over_replicas_that_contain_it():
    states = pack_rows(np.array([[1, 2], [5, 5], [3, 6]]))
    replicas = pa.table(
        {"fold": [0] * 3, "block": [1, 1, 0], "slot": [7, -1, 7], "state": states}
    )
    averaged = blocks.average_replicas(replicas)
    assert averaged["slot"].to_pylist() == [-1, 7]
    assert unpack_rows(averaged["state"]).tolist() == [[5, 5], [2, 4]]


def visits(**settings):
    """Return sorted (sequence number, row position) pairs for a small three-epoch training run."""
    settings = TrainingSettings(batch_size=4, epochs=3, workers=3, **settings)
    plan = replace(FOLD_PLAN, rows=23, gap_start=9, gap_rows=6)
    schedule = []
    for completed_steps in range(0, plan.steps(settings), 2):
        period = plan.period(settings, completed_steps, completed_steps + 2)
        for s in plan.stretches(settings, period):
            for position in range(s.start, s.end):
                seq_no = s.base + ((position + s.shift) * s.factor + s.turn) % s.size
                schedule += [(seq_no, position)] * (seq_no in period)
    return sorted(schedule)


def test_periods_cover_all_epochs_and_skip_holdout_rows():
    assert visits() == list(enumerate([*range(9), *range(15, 29)] * 3))[:68]


@pytest.mark.parametrize("buffer", [10, 1000])
def test_shuffled_epochs_are_distinct_permutations_of_training_rows(buffer):
    schedule = visits(drop_remainder=False, shuffle_buffer=buffer)
    epoch_orders = [
        tuple(position for seq_no, position in schedule if seq_no // 24 == i)
        for i in range(3)
    ]
    assert [sorted(order) for order in epoch_orders] == [
        [*range(9), *range(15, 29)]
    ] * 3
    assert len(set(epoch_orders)) == 3
    assert schedule != visits(drop_remainder=False, shuffle_buffer=buffer, seed=1)


def test_unused_weights_decay_to_zero_without_becoming_subnormal():
    spec = ModelSpec(FeatureSpec("y", ("a", "b"), ("c",)), "factorization", {"rank": 0})
    steps = np.arange(1, 3001)
    empty = pa.array([], pa.int64())
    zeros = np.zeros((len(steps), 2), np.int64)
    features = {
        "numbers": to_list_array(np.float32(zeros)),
        "slots": to_list_array(zeros[:, :1]),
    }
    replica = blocks.Replica(spec, FOLD_PLAN, pa.table({"slot": empty, "step": empty}))
    replica.layers["linear"].weights[:] = 0.01
    replica.train(pa.table({"step": steps, "label": steps % 2, **features}))
    magnitudes = np.abs(replica.layer_state())
    assert not replica.layers["linear"].weights.any()
    assert magnitudes[magnitudes > 0].min() >= np.finfo(np.float32).smallest_normal


def test_training_does_not_sort_indices_or_rebuild_layers_per_step(monkeypatch):
    layer_sizes = {"embedding": 2, "cross": (3,), "deep": (4,)}
    spec = ModelSpec(FeatureSpec("y", ("a", "b"), ("c", "d")), "click", layer_sizes)
    rng = np.random.default_rng(0)
    empty = pa.array([], pa.int64())
    calls = []
    features = {"numbers": rng.random((40, 2)), "slots": rng.integers(30, size=(40, 2))}
    columns = {name: to_list_array(matrix) for name, matrix in features.items()}
    rows = pa.table(
        {"step": np.arange(40) // 8 + 1, "label": np.arange(40) % 2, **columns}
    )
    weights = pa.table({"slot": empty, "step": empty})
    layers = b""
    trainable_slots = np.arange(25)
    continuous = blocks.Replica(spec, FOLD_PLAN, weights, learn=trainable_slots)
    for batch in blocks.chunks(len(rows), 8):
        resumed = blocks.Replica(spec, FOLD_PLAN, weights, layers, trainable_slots)
        resumed.train(rows[batch])
        (slots, states), layers = (
            resumed.token_states(),
            resumed.layer_state().tobytes(),
        )
        weights = pa.table(
            {"slot": slots, "step": np.zeros_like(slots), "state": states}
        )

    unique = np.unique
    as_layers = blocks.Replica._as_layers
    monkeypatch.setattr(
        np, "unique", lambda *a, **k: calls.append(1) or unique(*a, **k)
    )
    monkeypatch.setattr(
        blocks.Replica, "_as_layers", lambda *a: calls.append(1) or as_layers(*a)
    )
    continuous.train(rows)
    assert (
        continuous.token_states()[1] == states
        and continuous.layer_state().tobytes() == layers
    )
    assert len(calls) == 1
