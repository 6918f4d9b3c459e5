"""Model specification, training settings and the batch schedule derived from them."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from clickmill.functions.draws import DEFAULT_SEED
from clickmill.models.networks import NETWORKS, Network
from clickmill.spec import FeatureSpec


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for Adam on class-weighted log loss with an L2 penalty.

    The learning rate is multiplied by ``decay`` every ``decay_steps`` steps, and each gradient
    tensor is clipped to ``clip_norm`` (0 disables clipping). A large ``epsilon`` in Adam's
    denominator damps updates to weights with little gradient signal.

    Each of the ``workers`` trains on one batch per step, and their weights are averaged and
    checkpointed every ``sync_steps`` steps. The model depends only on these settings and the data;
    the cluster's core count only determines how many workers run concurrently.

    With ``drop_remainder``, batches span epoch boundaries and the final partial batch is dropped;
    without it, every epoch ends with its own partial batch. A nonzero ``shuffle_buffer`` reshuffles
    each consecutive block of that many rows in every epoch.

    The history is written every ``history_steps`` steps, at a checkpoint, and held-out rows are
    evaluated in chunks of ``evaluation_rows``.
    """

    class_weights: tuple[float, float] = (0.25, 0.75)
    l2: float = 0.0001
    learning_rate: float = 0.001
    decay: float = 0.96
    decay_steps: int = 100_000
    clip_norm: float = 1.0
    epsilon: float = 1e-7
    batch_size: int = 128
    epochs: int = 1
    seed: int = DEFAULT_SEED
    thresholds: int = 5
    workers: int = 8
    sync_steps: int = 100
    drop_remainder: bool = True
    shuffle_buffer: int = 0
    history_steps: int = 100
    evaluation_rows: int = 12_800

    def __post_init__(self) -> None:
        counts = "decay_steps batch_size epochs workers sync_steps history_steps evaluation_rows"
        for name in counts.split():
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if not 0 <= self.shuffle_buffer < 2**31:
            raise ValueError("shuffle_buffer must lie between 0 and 2 ** 31")

    def rate_at(self, step: int) -> float:
        """Return the learning rate at a 1-based step."""
        return self.learning_rate * self.decay ** ((step - 1) // self.decay_steps)


@dataclass(frozen=True)
class ModelSpec:
    """A model's feature spec, network type and sizes, and training settings."""

    spec: FeatureSpec
    kind: str = "click"
    sizes: Mapping = field(default_factory=dict)
    settings: TrainingSettings = TrainingSettings()

    @property
    def network(self) -> Network:
        """The network for these features."""
        return NETWORKS[self.kind](
            len(self.spec.numbers), len(self.spec.categories), **self.sizes
        )

    def to_json(self) -> dict:
        """Return the model spec as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_json(cls, data: Mapping) -> ModelSpec:
        """Build a model spec from the output of :meth:`to_json`."""
        spec, sizes, settings = (
            lists_to_tuples(data[k]) for k in ("spec", "sizes", "settings")
        )
        return cls(
            FeatureSpec(**spec), data["kind"], sizes, TrainingSettings(**settings)
        )


class ShuffleSegment(NamedTuple):
    """The stored row positions ``[start, end)`` within one shuffle buffer of one epoch.

    A position's sequence number is ``base + ((position + shift) * factor + turn) % size``.
    """

    start: int
    end: int
    shift: int
    base: int
    size: int
    factor: int
    turn: int


@dataclass(frozen=True)
class FoldPlan:
    """The batch schedule for training on the stored examples with one fold held out.

    Examples are indexed in fold order, so the training rows cover all positions except one gap.
    They are assigned sequence numbers epoch by epoch, then split into batches that are distributed
    round-robin to the workers. ``means``, ``deviations`` and ``prior_logit`` are computed from the
    training rows only. A model that continues training on other examples keeps these three values
    and resumes its step count from ``earlier_steps``.
    """

    fold: int
    rows: int
    gap_start: int
    gap_rows: int
    prior_logit: float
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    earlier_steps: int = 0

    def steps(self, settings: TrainingSettings) -> int:
        """Return the total number of training steps, including ``earlier_steps``."""
        per_step = settings.workers * settings.batch_size
        return self.earlier_steps + -(-self._running_numbers(settings) // per_step)

    def period(
        self, settings: TrainingSettings, start_step: int, end_step: int
    ) -> range:
        """Return the sequence numbers covered by the steps in ``(start_step, end_step]``."""
        per_step = settings.workers * settings.batch_size
        start, end = (
            (step - self.earlier_steps) * per_step for step in (start_step, end_step)
        )
        return range(start, min(end, self._running_numbers(settings)))

    def stretches(
        self, settings: TrainingSettings, period: range
    ) -> Iterator[ShuffleSegment]:
        """Yield the segments of row positions whose sequence numbers may fall in ``period``."""
        span = self._epoch_span(settings)
        buffer = settings.shuffle_buffer
        for epoch in (
            range(period.start // span, -(-period.stop // span)) if period else ()
        ):
            base = epoch * span
            first = max(period.start - base, 0)
            end = min(period.stop - base, self.rows)
            for start in (
                range(first - first % buffer, end, buffer) if buffer else [first]
            ):
                stop = min(start + buffer, self.rows) if buffer else end
                seed = f"{settings.seed} {epoch} {start}"
                permutation = (
                    _affine_permutation(stop - start, seed) if buffer else (1, 0)
                )
                split = min(max(self.gap_start, start), stop)
                for low, high, gap in (start, split, 0), (split, stop, self.gap_rows):
                    if low < high:
                        layout = (
                            low + gap,
                            high + gap,
                            -gap - start,
                            base + start,
                            stop - start,
                        )
                        yield ShuffleSegment(*layout, *permutation)

    def _epoch_span(self, settings: TrainingSettings) -> int:
        alignment = (
            1 if settings.drop_remainder else settings.workers * settings.batch_size
        )
        return -(-self.rows // alignment) * alignment

    def _running_numbers(self, settings: TrainingSettings) -> int:
        total = settings.epochs * self._epoch_span(settings)
        return total - total % settings.batch_size


def _affine_permutation(size: int, seed: str) -> tuple[int, int]:
    """Return a random factor and offset that make ``(n * factor + offset) % size`` a bijection."""
    rng = random.Random(seed)
    while math.gcd(factor := rng.randint(1, size), size) != 1:
        continue
    return factor, rng.randrange(size)


def lists_to_tuples(values: Mapping) -> dict:
    """Return a copy of deserialized settings with list values converted to tuples."""
    return {name: tuple(v) if isinstance(v, list) else v for name, v in values.items()}
