import json

import pytest
from pyspark.sql.types import (
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from clickmill.config import PRESET_FOLDER, load_config
from clickmill.models.settings import ModelSpec, TrainingSettings
from clickmill.presets import DISPLAY_ADS_SPEC, preset
from clickmill.spec import FeatureSpec, RecordField


def test_feature_selection_deduplicates_and_preserves_order_within_roles():
    selected = DISPLAY_ADS_SPEC.select(
        ["c14", "i3", "nonsense", "c2", "c14", "i1", "label"]
    )
    assert selected.fields == ("i3", "i1", "c14", "c2")
    assert DISPLAY_ADS_SPEC.select([]) == DISPLAY_ADS_SPEC


def test_from_schema_infers_roles_from_types_in_natural_sort_order():
    types = dict(
        i10=LongType, c10=StringType, y=IntegerType, i2=FloatType, c2=StringType
    )
    schema = StructType(
        [StructField(name, data_type()) for name, data_type in types.items()]
    )
    assert FeatureSpec.from_schema(schema, "y") == FeatureSpec(
        "y", ("i2", "i10"), ("c2", "c10")
    )


@pytest.mark.parametrize(
    "name", sorted(path.stem for path in PRESET_FOLDER.glob("*.toml"))
)
def test_preset_model_spec_round_trips_through_json(name):
    model_spec = preset(name).recipe
    assert (
        ModelSpec.from_json(json.loads(json.dumps(model_spec.to_json()))) == model_spec
    )


@pytest.mark.parametrize("suffix", ["json", "yml"])
def test_extends_merges_base_config_by_section(tmp_path, suffix):
    if suffix == "yml":
        pytest.importorskip("yaml")
    path = tmp_path / f"job.{suffix}"
    path.write_text(
        json.dumps({"extends": "preset:display", "training": {"epochs": 3}})
    )
    config = load_config(path, folds=4)
    assert (config.folds, config.training.epochs, config.training.batch_size) == (
        4,
        3,
        128,
    )
    assert config.recipe.network.cross == (200, 200, 200)
    assert len(config.selected.fields) == 34


@pytest.mark.parametrize(
    "mistake",
    [
        {"source": "ftp"},
        {"train_from": "memory"},
        {"source": "table"},
        {"folds": 0},
        {"training": {"batch_size": 0}},
    ],
)
def test_rejects_invalid_setting_at_load_time(mistake):
    with pytest.raises(ValueError):
        preset("display", **mistake)


def test_only_vector_features_require_record_schema():
    assert (
        preset("display", records=()).feature_fields == preset("display").feature_fields
    )
    with pytest.raises(ValueError, match="headline_embedding"):
        assert preset("search", records=()).feature_fields
    with pytest.raises(ValueError, match="float64"):
        RecordField("x", "float64")


def test_learning_rate_follows_staircase_decay():
    settings = TrainingSettings(decay=0.5, decay_steps=1000)
    assert [*map(settings.rate_at, (1, 1000, 1001, 2001))] == [
        0.001,
        0.001,
        0.0005,
        0.00025,
    ]
