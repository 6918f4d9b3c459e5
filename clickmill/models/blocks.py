"""Per-task training and scoring on a block of rows, using only the weights those rows reference.

Token weights are stored in a ``(slot, step, state)`` table, where the latest step of each slot is
current. A token's slot is a non-negative hash, and slot ``-1 - f`` is the out-of-vocabulary (OOV)
slot of categorical feature f. A state holds the weights followed by their two Adam moments, packed
as float32; a null state marks a token that must remain OOV. The layers are stored separately as
one flat state.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.models.networks import Layer, Layers, Network, sigmoid
from clickmill.models.settings import FoldPlan, ModelSpec
from clickmill.sources.buffers import to_matrix, pack_rows, unpack_rows

# Adam's decay rates for the first and second moments.
ADAM_BETAS = (0.9, 0.999)
INITIAL_SCALE = 0.05
# L2 regularization decays unused weights indefinitely. Flush weights and moments below this
# threshold to zero before they become subnormal floats, which are much slower to multiply.
UNDERFLOW_THRESHOLD = 1e-28
# Field interactions use far more memory than their input rows, so larger batches are chunked.
ROWS_PER_CHUNK = 128


def count_shared_slots(network: Network) -> int:
    """Count a replica's negative slots: the OOV slots and, below them, the layer parameter slots."""
    num_layer_params = sum(
        units * (inputs + 1) for units, inputs in network.layer_shapes().values()
    )
    return network.categories + math.ceil(num_layer_params / network.token_width)


def chunks(length: int, size: int = ROWS_PER_CHUNK) -> Iterator[slice]:
    """Split ``length`` items into consecutive slices of at most ``size``."""
    return (slice(start, start + size) for start in range(0, length, size))


def slots_isin(slots: np.ndarray, other_slots: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the slots that appear in ``other_slots``."""
    return pc.is_in(slots, pa.array(other_slots)).to_numpy(False)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is much faster on these integers than hash-based ``np.unique``."""
    values = np.sort(values, axis=None)
    return np.append(values[:1], values[1:].compress(values[1:] != values[:-1]))


def average_replicas(states: pa.Table) -> pa.Table:
    """Average ``state`` per ``slot`` for one fold, summing in ``block`` order for determinism."""
    states = states.sort_by([("slot", "ascending"), ("block", "ascending")])
    _, starts, counts = np.unique(
        states["slot"].to_numpy(), return_index=True, return_counts=True
    )
    means = np.add.reduceat(unpack_rows(states["state"]), starts) / counts[:, None]
    return (
        states.select(["fold", "slot"])
        .take(starts)
        .append_column("state", pack_rows(means))
    )


class Replica:
    """A task-local copy of the token ``weights`` and, if already trained, the ``layer_state``.

    Tokens in ``learn`` that are missing from the table get initial weights; other missing tokens
    remain OOV. For scoring, the states may omit the Adam moments.
    """

    def __init__(
        self,
        model_spec: ModelSpec,
        plan: FoldPlan,
        weights: pa.Table,
        layer_state: bytes = b"",
        learn: np.ndarray | None = None,
    ) -> None:
        self.network = model_spec.network
        self.settings = model_spec.settings
        self.plan = plan
        width = self.network.token_width
        num_shared_slots = count_shared_slots(self.network)
        trained = weights.drop_null().sort_by([("step", "descending")])
        trained = trained.take(
            np.unique(trained["slot"].to_numpy(), return_index=True)[1]
        )
        slots = [np.arange(-num_shared_slots, 0), trained["slot"].to_numpy()]
        if learn is not None:
            slots.append(learn[~slots_isin(learn, weights["slot"].to_numpy())])
        self.slots = _distinct(np.concatenate(slots))

        self._pieces = num_shared_slots - self.network.categories
        self._state = np.zeros((3, len(self.slots), width), np.float32)
        self.layers = self._as_layers(self._state[0, : self._pieces])
        self._layer_penalty, self._token_penalty = self._penalties()
        # Scratch buffers overwritten on every step: batch-local token indices and layer gradients.
        self._places = np.empty(len(self.slots), np.intp)
        self._of_batch, self._of_slice = np.empty((2, self._pieces, width), np.float32)
        self._batch_tensors = [
            *itertools.chain(*self._as_layers(self._of_batch).values())
        ]
        self._slice_layers = self._as_layers(self._of_slice)
        self._initialize()
        if layer_state:
            self._state[:, : self._pieces] = np.frombuffer(layer_state, "<f4").reshape(
                3, -1, width
            )
        if len(trained):
            indices = np.searchsorted(self.slots, trained["slot"].to_numpy())
            states = unpack_rows(trained["state"]).reshape(len(trained), -1, width)
            self._state[: states.shape[1], indices] = states.swapaxes(0, 1)

    def token_states(self) -> tuple[np.ndarray, pa.Array]:
        """Return the token slots and their current packed states."""
        slots = self.slots[self._pieces :]
        states = self._state[:, self._pieces :]
        return slots, pack_rows(
            states.swapaxes(0, 1).reshape(-1, 3 * self.network.token_width)
        )

    def layer_state(self) -> np.ndarray:
        """Return the current state of all layers as a flat array."""
        return self._state[:, : self._pieces].astype("<f4").ravel()

    def score(self, rows: pa.Table) -> np.ndarray:
        """Predict the click probability of each row."""
        numbers, tokens = self._inputs(rows)
        logits = [
            self.network.forward(
                self.layers, numbers[chunk], self._state[0][tokens[chunk]]
            )[0]
            for chunk in chunks(len(rows))
        ]
        return sigmoid(np.concatenate(logits).astype(np.float64))

    def train(self, rows: pa.Table) -> np.ndarray:
        """Run one Adam update per ``step`` mini-batch and return the pre-update scores."""
        numbers, tokens = self._inputs(rows)
        labels = rows["label"].to_numpy()
        scores = np.empty(len(rows))
        steps, starts = np.unique(rows["step"].to_numpy(), return_index=True)
        for step, batch in zip(steps.tolist(), map(slice, starts, [*starts[1:], None])):
            scores[batch] = self._step(
                step, numbers[batch], tokens[batch], labels[batch]
            )
        return scores

    def _step(
        self, step: int, numbers: np.ndarray, tokens: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Apply a regularized Adam update to the layers and only the tokens in this batch."""
        width = self.network.token_width
        active = _distinct(tokens.astype(np.int32)).astype(np.intp)
        self._places[active] = np.arange(len(active))
        indices = self._places.take(tokens)
        layer_state = self._state[:, : self._pieces]
        token_state = self._state.take(active, axis=1)
        weights = token_state[0].take(indices, axis=0)
        scores, layer_grads, row_grads = self._slopes(numbers, weights, labels)

        flat_idx = (
            np.arange(len(active) * width)
            .reshape(-1, width)
            .take(indices, axis=0)
            .ravel()
        )
        token_grads = np.float32(np.bincount(flat_idx, row_grads.ravel())).reshape(
            -1, width
        )
        token_grads += self._token_penalty * token_state[0]
        layer_grads += self._layer_penalty * layer_state[0]
        for tensor in (token_grads, *self._batch_tensors):
            self._clip(tensor)

        self._adam(layer_state, layer_grads, step)
        self._adam(token_state, token_grads, step)
        # View each token's weights as a single element to write them back in one copy.
        vector_dtype = np.dtype((np.void, 4 * width))
        for stored, updated in zip(
            self._state.view(vector_dtype), token_state.view(vector_dtype)
        ):
            stored.put(active, updated)
        return scores

    def _slopes(
        self, numbers: np.ndarray, tokens: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a batch's scores and the layer and per-row token gradients of its mean loss."""
        sample_weights = np.float32(self.settings.class_weights)[labels] / len(labels)
        scores = np.empty(len(labels))
        row_grads = np.empty_like(tokens)
        batch_grads = self._of_batch
        chunk_grads = self._of_slice
        batch_grads[:] = chunk_grads[:] = 0
        for chunk in chunks(len(labels)):
            logits, backward = self.network.forward(
                self.layers, numbers[chunk], tokens[chunk]
            )
            scores[chunk] = sigmoid(logits.astype(np.float64))
            logit_grads = np.float32(
                (scores[chunk] - labels[chunk]) * sample_weights[chunk]
            )
            row_grads[chunk] = backward(logit_grads, self._slice_layers)
            batch_grads += chunk_grads
        return scores, batch_grads, row_grads

    def _clip(self, gradient: np.ndarray) -> None:
        max_norm = self.settings.clip_norm
        if max_norm and (norm := math.sqrt(np.vdot(gradient, gradient))) > max_norm:
            gradient *= max_norm / norm

    def _adam(self, state: np.ndarray, gradient: np.ndarray, step: int) -> None:
        (weights, first_moment, second_moment), (beta1, beta2) = state, ADAM_BETAS
        first_moment += (1 - beta1) * (gradient - first_moment)
        second_moment += (1 - beta2) * (gradient * gradient - second_moment)
        step_size = (
            self.settings.rate_at(step) * math.sqrt(1 - beta2**step) / (1 - beta1**step)
        )
        weights -= (
            step_size * first_moment / (np.sqrt(second_moment) + self.settings.epsilon)
        )
        np.copyto(state, 0, where=np.abs(state) < UNDERFLOW_THRESHOLD)

    def _penalties(self) -> tuple[np.ndarray, np.ndarray]:
        """Return L2 gradient coefficients for layers and tokens; biases and the head are exempt."""
        decay = 2 * self.settings.l2
        penalize_embeddings = self.network.penalizes_embeddings
        layer_decay = np.zeros((self._pieces, self.network.token_width), np.float32)
        for name, layer in self._as_layers(layer_decay).items():
            if name != "head" and (
                penalize_embeddings or name not in ("num_scale", "num_shift")
            ):
                layer.weights[:] = decay
        token_decay = np.full(
            self.network.token_width, decay * penalize_embeddings, np.float32
        )
        token_decay[0] = decay
        return layer_decay, token_decay

    def _inputs(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return standardized numeric features and token weight indices, with OOV fallback."""
        raw = to_matrix(rows["numbers"], self.network.numbers)
        numbers = np.float32((raw - self.plan.means) / self.plan.deviations)
        indices = pc.index_in(
            pc.list_flatten(rows["slots"]), pa.array(self.slots)
        ).fill_null(-1)
        indices = indices.to_numpy().reshape(len(rows), self.network.categories)
        oov_indices = self._pieces + np.arange(self.network.categories)[::-1]
        return np.where(np.isnan(numbers), 0, numbers), np.where(
            indices < 0, oov_indices, indices
        )

    def _as_layers(self, buffer: np.ndarray) -> Layers:
        flat, layers = buffer.reshape(-1), {}
        for name, (units, inputs) in self.network.layer_shapes().items():
            weights = flat[: units * inputs]
            flat = flat[units * inputs :]
            bias, flat = flat[:units], flat[units:]
            layers[name] = Layer(weights.reshape(units, inputs), bias)
        return layers

    def _initialize(self) -> None:
        """Initialize weights from only the seed and slot, so they are identical on all workers."""
        rng = np.random.default_rng(self.settings.seed)
        for name, (weights, _) in self.layers.items():
            if name not in ("linear", "head"):
                weights[:] = rng.uniform(-INITIAL_SCALE, INITIAL_SCALE, weights.shape)
        self.layers["head"].weights[:] = 1
        self.layers["head"].bias[:] = self.plan.prior_logit
        token_offset = count_shared_slots(self.network)
        odd_keys = (
            rng.integers(2**64, size=(2, self.network.token_width - 1), dtype=np.uint64)
            | 1
        )
        hashes = (
            self.slots[token_offset:, None].astype(np.uint64) ^ odd_keys[1]
        ) * odd_keys[0]
        hashes = (hashes ^ (hashes >> 32)) * odd_keys[1]
        self._state[0, token_offset:, 1:] = hashes.view(np.int64) * (
            INITIAL_SCALE / 2**63
        )
