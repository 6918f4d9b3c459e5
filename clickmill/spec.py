"""Specifications for impression log column roles and the field layout of record files."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql.types import NumericType, StringType, StructType

MISSING_TOKEN = "__MISSING__"
UNKNOWN_TOKEN = "[UNK]"

# Maps each supported record field type to its Spark SQL type.
RECORD_TYPES = {"int64": "bigint", "float32": "float", "string": "string"}


def natural_sort(names: Iterable[str]) -> tuple[str, ...]:
    """Sort names with their digits compared as numbers, so that ``c2`` precedes ``c10``."""

    def sort_key(name: str) -> list:
        parts = re.split("([0-9]+)", name)
        return [int(part) if index % 2 else part for index, part in enumerate(parts)]

    return tuple(sorted(names, key=sort_key))


@dataclass(frozen=True)
class FeatureSpec:
    """A log's label column and its numeric, categorical and fixed-length vector features."""

    label: str
    numbers: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    vectors: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        """The scalar feature names: numeric first, then categorical."""
        return (*self.numbers, *self.categories)

    @classmethod
    def from_json(cls, path: str | Path) -> FeatureSpec:
        """Load a feature spec from a JSON file of column roles."""
        roles = _load_json(path)
        return cls(
            label=roles["label"],
            numbers=tuple(roles.get("num_features", ())),
            categories=tuple(roles.get("cat_features", ())),
            vectors=tuple(roles.get("embedded_features", ())),
        )

    @classmethod
    def from_schema(
        cls, schema: StructType, label: str, ignore: Iterable[str] = ()
    ) -> FeatureSpec:
        """Infer numeric and categorical features from column types, each in natural sort order."""
        excluded = {label, *ignore}

        def get_columns_of_type(dtype: type) -> tuple[str, ...]:
            return natural_sort(
                f.name
                for f in schema
                if isinstance(f.dataType, dtype) and f.name not in excluded
            )

        return cls(
            label, get_columns_of_type(NumericType), get_columns_of_type(StringType)
        )

    def select(self, names: Iterable[str]) -> FeatureSpec:
        """Select the named features, deduplicated and in input order; an empty list selects all."""
        selected = tuple(dict.fromkeys(names))
        if not selected:
            return self
        roles = (self.numbers, self.categories, self.vectors)
        return FeatureSpec(
            self.label, *(tuple(n for n in selected if n in role) for role in roles)
        )


@dataclass(frozen=True)
class RecordField:
    """One field of a training record.

    A ``length`` of None allows variable-length lists. Without a default, missing values stay null.
    """

    name: str
    type: str
    length: int | None = 1
    default: int | float | str | None = None

    def __post_init__(self) -> None:
        if self.type not in RECORD_TYPES:
            raise ValueError(
                f"{self.name}: type {self.type!r} is not in {sorted(RECORD_TYPES)}"
            )
        if self.length is not None and self.length < 1:
            raise ValueError(f"{self.name}: length must be at least 1")

    @property
    def element_type(self) -> str:
        """The Spark SQL type of a single element."""
        return RECORD_TYPES[self.type]

    @property
    def column_type(self) -> str:
        """The Spark SQL type of the column: a scalar for length 1, otherwise an array."""
        return self.element_type if self.length == 1 else f"array<{self.element_type}>"


def load_record_fields(path: str | Path) -> tuple[RecordField, ...]:
    """Load a record specification: the name, length, type and default of every field."""
    return tuple(
        RecordField(
            entry["name"],
            entry["type"],
            entry.get("len", 1),
            entry.get("default_value"),
        )
        for entry in _load_json(path)["fields"]
    )


def load_schema(path: str | Path) -> StructType:
    """Load column names and types from a file in Spark's JSON schema format."""
    return StructType.fromJson(_load_json(path))


def _load_json(path: str | Path) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))
