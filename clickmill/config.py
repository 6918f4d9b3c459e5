"""Job configuration for the profile, prepare, vocabulary, train and infer tasks."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql.types import StructType

from clickmill.functions.draws import DEFAULT_SEED
from clickmill.models.settings import ModelSpec, TrainingSettings, lists_to_tuples
from clickmill.spec import FeatureSpec, RecordField, load_record_fields, load_schema

PRESET_FOLDER = Path(__file__).resolve().parent / "presets"
SOURCES = ("logs", "table", "search")
TRAINING_INPUTS = ("records", "input")


@dataclass(frozen=True)
class InferenceSettings:
    """Settings for scoring an unlabelled ``input`` with the same layout as the training input.

    The model is loaded from, in order of precedence: the two tables in the ``weights`` directory;
    the ``fold`` and ``step`` under ``checkpoints``; the ``published`` directory written by the
    epochs or update task; or the latest weights for that fold in the work directory.
    """

    input: str = ""
    weights: str = ""
    checkpoints: str = ""
    published: str = ""
    fold: int = 0
    step: int = 0


@dataclass(frozen=True)
class JobConfig:
    """Configuration for a dataset and all jobs that run on it.

    ``source`` is the format of ``input``: shard directories of text ``logs``, a Parquet ``table``
    with a shard column, or a directory with the three ``search`` tables. Column types of text logs
    are inferred if no ``schema`` is given. ``key`` lists the columns that identify and order rows
    within a shard; they are included in the training records. ``train_from`` selects whether models
    train on the prepared ``records`` or directly on the ``input``. With ``reshuffle``, the epochs
    task shuffles all rows for each epoch, seeded by ``shuffle_seed``. Every job writes its output
    under ``work_dir``.
    """

    roles: FeatureSpec
    input: str = ""
    work_dir: str = ""
    source: str = "logs"
    key: tuple[str, ...] = ()
    schema: StructType | None = None
    records: tuple[RecordField, ...] = ()
    features: tuple[str, ...] = ()
    scaling: str = "none"
    truncate_fills: bool = False
    audit_missing: bool = False
    dense_vectors: bool = False
    folds: int = 10
    train_from: str = "records"
    reshuffle: bool = True
    shuffle_seed: int = DEFAULT_SEED
    model: Mapping = field(default_factory=dict)
    training: TrainingSettings = TrainingSettings()
    inference: InferenceSettings = InferenceSettings()

    def __post_init__(self) -> None:
        for name, choices in (("source", SOURCES), ("train_from", TRAINING_INPUTS)):
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} is {getattr(self, name)!r}; choose from {choices}"
                )
        if not self.key and (self.source != "logs" or self.train_from == "input"):
            raise ValueError("the configuration must name the key of its rows")
        if self.folds < 1:
            raise ValueError("folds must be at least 1")

    @property
    def selected(self) -> FeatureSpec:
        """The features that the model uses."""
        return self.roles.select(self.features)

    @property
    def feature_fields(self) -> tuple[RecordField, ...]:
        """The record fields of the selected features; only vectors have to be declared."""
        spec = self.selected
        fields = {
            name: RecordField(name, "float32", default=0.0) for name in spec.numbers
        }
        fields |= {
            name: RecordField(name, "string", default="") for name in spec.categories
        }
        fields |= {record_field.name: record_field for record_field in self.records}
        if missing_vectors := set(spec.vectors) - set(fields):
            raise ValueError(
                f"the record specification lacks the vectors {sorted(missing_vectors)}"
            )
        return tuple(fields[name] for name in (*spec.fields, *spec.vectors))

    @property
    def recipe(self) -> ModelSpec:
        """The specification of the click model to train."""
        return ModelSpec(self.selected, "click", dict(self.model), self.training)

    def folder(self, name: str) -> str:
        """Return the output directory for ``name`` under ``work_dir``."""
        if not self.work_dir:
            raise ValueError("the configuration names no work_dir")
        return f"{self.work_dir}/{name}"


def load_config(path: str | Path, **overrides) -> JobConfig:
    """Load a TOML, JSON or YAML configuration; keyword arguments override its entries.

    The ``roles``, ``schema``, ``records`` and ``extends`` paths are resolved relative to the
    configuration file. ``extends = "preset:display"`` refers to a preset bundled with the package.
    """
    entries = lists_to_tuples(_merge_config(_read_entries(Path(path)), overrides))
    entries["model"] = lists_to_tuples(entries.get("model", {}))
    entries["training"] = TrainingSettings(
        **lists_to_tuples(entries.get("training", {}))
    )
    entries["inference"] = InferenceSettings(**entries.get("inference", {}))
    return JobConfig(**entries)


def _read_entries(path: Path) -> dict:
    entries = _parse_config_file(path)
    loaders = {
        "roles": FeatureSpec.from_json,
        "schema": load_schema,
        "records": load_record_fields,
    }
    for name in loaders.keys() & entries.keys():
        entries[name] = loaders[name](path.parent / entries[name])
    if not (base_path := entries.pop("extends", None)):
        return entries
    if base_path.startswith("preset:"):
        base_path = PRESET_FOLDER / f"{base_path.removeprefix('preset:')}.toml"
    return _merge_config(_read_entries(path.parent / base_path), entries)


def _merge_config(base: dict, overrides: dict) -> dict:
    sections = {
        name: base.get(name, {}) | v
        for name, v in overrides.items()
        if isinstance(v, dict)
    }
    return base | overrides | sections


def _parse_config_file(path: Path) -> dict:
    text = path.read_text(encoding="utf-8")
    if path.suffix in (".yml", ".yaml"):
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError(
                "reading YAML needs PyYAML; TOML and JSON need nothing"
            ) from error
        return yaml.safe_load(text)
    return json.loads(text) if path.suffix == ".json" else tomllib.loads(text)
