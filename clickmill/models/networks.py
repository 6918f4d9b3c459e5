"""The arithmetic of the click models on one mini-batch, as tasks run it.

A network sees ``numbers`` (rows x numbers) and ``tokens`` (rows x categories x weights), where a
token's first weight is its linear weight. Inside, rows are the last axis, so that every layer is
one matrix product. The click network follows Lian et al. (KDD 2018).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Probabilities from logits of any size, without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


MIN_NORM = 1e-12
# Each activation, and its derivative in terms of its own output.
ACTIVATIONS = {
    "relu": (lambda x: np.maximum(x, 0), lambda y: y > 0),
    "tanh": (np.tanh, lambda y: 1 - y * y),
    "sigmoid": (sigmoid, lambda y: y * (1 - y)),
    "linear": (lambda x: x, lambda y: 1),
}


class Layer(NamedTuple):
    """The weights (units x inputs) and biases of a layer, or their gradients."""

    weights: np.ndarray
    bias: np.ndarray


Layers = dict[str, Layer]
# Takes the loss's slope per row, fills in the layers' gradients and returns those of the inputs.
Backward = Callable[[np.ndarray, Layers], np.ndarray]


@dataclass(frozen=True)
class ClickNetwork:
    """A linear part, explicit field interactions and dense layers over shared field embeddings.

    The normalized form scales every layer's output to length 1 and learns a final scale. The
    ``plain`` form does neither, embeds numbers without a shift and has biases on both outputs.
    The dense layers use ``activation`` and the interactions ``cross_activation``, before scaling.
    """

    numbers: int
    categories: int
    embedding: int = 10
    cross: tuple[int, ...] = (200, 200, 200)
    deep: tuple[int, ...] = (400, 400)
    activation: str = "relu"
    plain: bool = False
    cross_activation: str = "linear"

    def __post_init__(self) -> None:
        if unknown := {self.activation, self.cross_activation} - set(ACTIVATIONS):
            raise ValueError(
                f"unknown activation {min(unknown)!r}; use one of {list(ACTIVATIONS)}"
            )

    @property
    def token_width(self) -> int:
        """The number of weights per token."""
        return 1 + self.embedding

    @property
    def penalizes_embeddings(self) -> bool:
        """Whether the L2 penalty covers the embeddings of tokens and numbers."""
        return not self.plain

    def layer_shapes(self) -> dict[str, tuple[int, int]]:
        """The units and inputs of every layer."""
        fields = self.numbers + self.categories
        shapes = dict.fromkeys(
            ("num_scale", "num_shift"), (self.numbers, self.embedding)
        )
        shapes["linear"] = (1, self.numbers)
        for no, (units, below) in enumerate(zip(self.cross, (fields, *self.cross)), 1):
            shapes[f"cross{no}"] = (units, fields * below)
        shapes["cross_out"] = (1, sum(self.cross))
        widths = (fields * self.embedding, *self.deep)
        for no, (units, below) in enumerate(zip(self.deep, widths), 1):
            shapes[f"deep{no}"] = (units, below)
        return shapes | {"deep_out": (1, widths[-1]), "head": (1, 1)}

    def embed(
        self, layers: Layers, numbers: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """The embeddings (fields x dimensions x rows), numbers first."""
        scaled = layers["num_scale"].weights[:, :, None] * numbers.T[:, None, :]
        if not self.plain:
            scaled += layers["num_shift"].weights[:, :, None]
        fields = np.empty(
            (self.numbers + self.categories, *scaled.shape[1:]), scaled.dtype
        )
        return np.concatenate([scaled, tokens[:, :, 1:].transpose(1, 2, 0)], out=fields)

    def linear_logit(
        self, layers: Layers, numbers: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """The first-order logit of each row."""
        linear = layers["linear"]
        return (
            linear.bias[0] + numbers @ linear.weights[0] + tokens[:, :, 0].sum(axis=1)
        )

    def cross_logits(
        self, layers: Layers, fields: np.ndarray
    ) -> tuple[np.ndarray, Backward]:
        """What each order of interaction adds to the logit (layers x rows), without a bias."""
        activate, derivative = ACTIVATIONS[self.cross_activation]
        count, dimensions, rows = fields.shape
        base = below = fields.reshape(count, -1)
        first_units = np.cumsum((0, *self.cross))
        logits = np.zeros((len(self.cross), rows), fields.dtype)
        trail = []
        for no, units in enumerate(self.cross):
            name, own = f"cross{no + 1}", slice(*first_units[no : no + 2])
            cube = layers[name].weights.reshape(units, count, len(below))
            products, unmix = _weighted_products(cube, base, below)
            active = activate(products + layers[name].bias[:, None])
            output, unscale = self._normalize(active.reshape(-1, rows))
            pooled = output.reshape(units, dimensions, rows).sum(axis=1)
            logits[no] = layers["cross_out"].weights[0, own] @ pooled
            trail.append((name, own, unmix, active, unscale, pooled))
            below = output.reshape(units, -1)

        def backward(slope: np.ndarray, gradients: Layers) -> np.ndarray:
            d_fields, d_output = np.zeros_like(base), 0
            for name, own, unmix, active, unscale, pooled in reversed(trail):
                gradients["cross_out"].weights[0, own] = pooled @ slope
                d_pooled = np.outer(
                    layers["cross_out"].weights[0, own], np.tile(slope, dimensions)
                )
                d_active = unscale((d_output + d_pooled).reshape(-1, rows)).reshape(
                    active.shape
                )
                d_raw = d_active * derivative(active)
                d_cube, d_base, d_output = unmix(d_raw)
                gradients[name].weights[:] = d_cube.reshape(len(pooled), -1)
                gradients[name].bias[:] = d_raw.sum(axis=1)
                d_fields += d_base
            return (d_fields + d_output).reshape(fields.shape)

        return logits, backward

    def deep_logit(
        self, layers: Layers, fields: np.ndarray
    ) -> tuple[np.ndarray, Backward]:
        """The logit of the dense layers, without a bias."""
        activate, derivative = ACTIVATIONS[self.activation]
        top, trail = fields.reshape(-1, fields.shape[2]), []
        for no in range(1, len(self.deep) + 1):
            layer = layers[f"deep{no}"]
            active = activate(layer.weights @ top + layer.bias[:, None])
            output, unscale = self._normalize(active)
            trail.append((f"deep{no}", top, active, unscale))
            top = output

        def backward(slope: np.ndarray, gradients: Layers) -> np.ndarray:
            gradients["deep_out"].weights[0] = top @ slope
            d_output = np.outer(layers["deep_out"].weights[0], slope)
            for name, below, active, unscale in reversed(trail):
                d_raw = unscale(d_output) * derivative(active)
                gradients[name].weights[:] = d_raw @ below.T
                gradients[name].bias[:] = d_raw.sum(axis=1)
                d_output = layers[name].weights.T @ d_raw
            return d_output.reshape(fields.shape)

        return layers["deep_out"].weights[0] @ top, backward

    def output_bias(self, layers: Layers, name: str) -> float:
        """The bias of ``cross_out`` or ``deep_out``, which only the plain form has."""
        return layers[name].bias[0] if self.plain else 0.0

    def head(self, layers: Layers, total: np.ndarray) -> np.ndarray:
        """The final logit from the sum of the three parts."""
        head = layers["head"]
        return (total if self.plain else head.weights[0, 0] * total) + head.bias[0]

    def forward(
        self, layers: Layers, numbers: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, Backward]:
        """The final logit of each row, and the way back to the tokens' gradients."""
        fields = self.embed(layers, numbers, tokens)
        cross, cross_backward = self.cross_logits(layers, fields)
        deep, deep_backward = self.deep_logit(layers, fields)
        biases = self.output_bias(layers, "cross_out") + self.output_bias(
            layers, "deep_out"
        )
        total = (
            self.linear_logit(layers, numbers, tokens)
            + cross.sum(axis=0)
            + deep
            + biases
        )

        def backward(slope: np.ndarray, gradients: Layers) -> np.ndarray:
            gradients["head"].bias[0] = slope.sum()
            if not self.plain:
                gradients["head"].weights[0, 0] = slope @ total
                slope = slope * layers["head"].weights[0, 0]
            for name in (
                ("linear", "cross_out", "deep_out") if self.plain else ("linear",)
            ):
                gradients[name].bias[0] = slope.sum()
            gradients["linear"].weights[0] = slope @ numbers
            d_fields = cross_backward(slope, gradients) + deep_backward(
                slope, gradients
            )
            d_numbers = d_fields[: self.numbers]
            gradients["num_scale"].weights[:] = np.einsum(
                "fdr,rf->fd", d_numbers, numbers
            )
            if not self.plain:
                gradients["num_shift"].weights[:] = d_numbers.sum(axis=2)
            return _token_gradients(slope, d_fields[self.numbers :].transpose(2, 0, 1))

        return self.head(layers, total), backward

    def _normalize(
        self, raw: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        if self.plain:
            return raw, lambda slope: slope
        norm = np.maximum(np.sqrt(np.einsum("ur,ur->r", raw, raw)), MIN_NORM)
        unit = raw / norm
        return (
            unit,
            lambda slope: (slope - unit * np.einsum("ur,ur->r", unit, slope)) / norm,
        )


@dataclass(frozen=True)
class FactorizationNetwork:
    """A field-aware factorization machine; with rank 0 it is a logistic regression.

    Each token has a vector of length ``rank`` for every other field, and each pair of fields adds
    the dot product of the two vectors that its tokens hold for each other.
    """

    numbers: int
    categories: int
    rank: int = 4
    penalizes_embeddings = True

    @property
    def token_width(self) -> int:
        """The number of weights per token."""
        return 1 + (self.categories - 1) * self.rank

    def layer_shapes(self) -> dict[str, tuple[int, int]]:
        """The units and inputs of every layer."""
        return {"linear": (1, self.numbers), "head": (1, 0)}

    def forward(
        self, layers: Layers, numbers: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, Backward]:
        """The logit of each row, and the way back to the tokens' gradients."""
        rows, count, width = tokens.shape
        # Vector k of field f is for field f + k + 1, whose vector count - k - 2 is for field f.
        field, vector, entry = np.ogrid[:count, : count - 1, : self.rank]
        other_field = (field + vector + 1) % count
        other_vector = count - vector - 2
        opposite = other_field * width + 1 + other_vector * self.rank + entry
        partners = tokens.reshape(rows, -1).take(
            opposite.reshape(count, width - 1), axis=1
        )
        pairs = np.einsum("rfw,rfw->r", tokens[:, :, 1:], partners) / 2
        linear = tokens[:, :, 0].sum(axis=1) + numbers @ layers["linear"].weights[0]

        def backward(slope: np.ndarray, gradients: Layers) -> np.ndarray:
            gradients["head"].bias[0] = slope.sum()
            gradients["linear"].weights[0] = slope @ numbers
            return _token_gradients(slope, partners * slope[:, None, None])

        return layers["head"].bias[0] + linear + pairs, backward


Network = ClickNetwork | FactorizationNetwork
NETWORKS = {"click": ClickNetwork, "factorization": FactorizationNetwork}


def _weighted_products(
    cube: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """``sum(cube[h, i, j] * left[i] * right[j])`` per unit h, and the way back to all three inputs.

    The longer side is summed first, by a matrix product, which keeps the intermediate result small.
    """
    if len(left) > len(right):
        products, mirrored = _weighted_products(cube.swapaxes(1, 2), right, left)

        def swapped_back(slope: np.ndarray) -> tuple[np.ndarray, ...]:
            d_cube, d_right, d_left = mirrored(slope)
            return d_cube.swapaxes(1, 2), d_left, d_right

        return products, swapped_back

    flat = cube.reshape(-1, len(right))
    mixed = (flat @ right).reshape(len(cube), len(left), -1)

    def backward(slope: np.ndarray) -> tuple[np.ndarray, ...]:
        d_mixed = (slope[:, None, :] * left).reshape(len(flat), -1)
        d_cube = (d_mixed @ right.T).reshape(cube.shape)
        return d_cube, np.einsum("hin,hn->in", mixed, slope), flat.T @ d_mixed

    return np.einsum("hin,in->hn", mixed, left), backward


def _token_gradients(slope: np.ndarray, d_embeddings: np.ndarray) -> np.ndarray:
    d_linear = np.broadcast_to(slope[:, None, None], (*d_embeddings.shape[:2], 1))
    return np.concatenate([d_linear, d_embeddings], axis=2)
