"""End-to-end CLI tests on a synthetic log with custom column names."""

import csv
import json
import posixpath
import random
from pathlib import Path

import pytest

from clickmill.cli import main
from clickmill.config import load_config
from clickmill.plans.inputs import read_impressions
from clickmill.sources import folders
from clickmill.sources.store import Store
from clickmill.sources.workspace import new_scratch_path
from tests import brute_force

CONFIG_TEMPLATE = """
roles = "roles.json"
input = "{folder}/logs"
work_dir = "{folder}/work"
key = ["path", "line_no"]
scaling = "standard"
dense_vectors = true
folds = 2
model = {{ embedding = 2, cross = [2], deep = [4] }}
training = {{ learning_rate = 0.05, batch_size = 16, epochs = 3, workers = 1 }}
inference = {{ input = "{folder}/next-day" }}
"""


def write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def published(spark, path):
    return Path(path, Store(spark, str(path)).notes["folder"])


def read_csv_rows(directory):
    lines_per_file = (
        path.read_text().splitlines() for path in directory.rglob("*.csv")
    )
    return [row for lines in lines_per_file for row in csv.DictReader(lines)]


def read_json_rows(directory):
    lines_per_file = (
        path.read_text().splitlines() for path in directory.glob("*.json")
    )
    return [json.loads(line) for lines in lines_per_file for line in lines]


def read_shard_lines(output_dir):
    shards = {
        path.name: sorted(path.glob("raw/part*.txt"))
        for path in output_dir.glob("part*")
    }
    return {
        n: "".join(f.read_text() for f in files).splitlines()
        for n, files in shards.items()
    }


@pytest.fixture
def config(spark, tmp_path):
    rng = random.Random(0)

    def make_line():
        site = rng.choice(["good", "bad", ' "a,b" ', ""])
        bought = int(rng.random() < (0.9 if site == "good" else 0.1))
        return f"{bought}\t{rng.choice(['', 0, 0, 3, 9])}\t{site}"

    for shard in range(3):
        write(
            tmp_path / f"logs/part0{shard}/raw/part.txt",
            [make_line() for _ in range(120)],
        )
    write(
        tmp_path / "next-day/part03/raw/part.txt",
        ["\tgood", "0\tgood", "3\tbad", "1\tnew"],
    )
    roles = {"label": "bought", "num_features": ["visits"], "cat_features": ["site"]}
    write(tmp_path / "roles.json", [json.dumps(roles)])
    write(tmp_path / "job.toml", [CONFIG_TEMPLATE.format(folder=tmp_path)])
    return str(tmp_path / "job.toml")


def test_end_to_end_pipeline_skips_completed_stages(spark, config, tmp_path):
    work_dir = tmp_path / "work"

    def get_stage_versions():
        stages = ("profile", "records", "vocabulary", "models", "evaluation")
        return [Store(spark, str(work_dir / stage)).version for stage in stages]

    main(["profile", config])
    main(["vocab", config])
    # Simulate partial output left by an interrupted stage.
    write(
        work_dir / "records/v000001-stopped/part00/data/part-0-0.tfrecord", ["cut off"]
    )
    main(["chain", config])
    first_run_versions = get_stage_versions()
    main(["chain", config])
    assert get_stage_versions() == first_run_versions and first_run_versions[:3] == [
        1,
        1,
        1,
    ]

    examples = brute_force.read_examples(
        published(spark, work_dir / "records") / "part01" / "data"
    )
    assert len(examples) == 120
    assert all({"bought", "visits", "site"} <= set(example) for example in examples)
    scores_df = (
        Store(spark, str(work_dir / "evaluation"))
        .read("scores")
        .select("label", "score")
    )
    assert brute_force.auc(*zip(*scores_df.collect())) > 0.75

    main(["infer", config])
    rows = sorted(
        read_csv_rows(published(spark, work_dir / "predictions")),
        key=lambda row: row["Id"],
    )
    assert [row["Id"] for row in rows] == [
        f"part03/raw/part.txt:{i}" for i in (1, 2, 3, 4)
    ]
    imputed_score, zero_visits_score, bad_site_score, _ = (
        float(row["Predicted"]) for row in rows
    )
    assert min(imputed_score, zero_visits_score) > 0.7 > bad_site_score

    main(["export-profile", config])
    export_dir = published(spark, work_dir / "profile-text")
    assert [row["total"] for row in read_json_rows(export_dir / "counts")] == [120] * 3
    tokens = {row["token"] for row in read_csv_rows(export_dir / "vocabularies")}
    assert tokens == {"good", "bad", ' "a,b" ', "__MISSING__"}

    write(tmp_path / "logs/part07/raw/part.txt", ["1\t4\tgood"] * 5)
    main(["chain", config])
    assert Store(spark, str(work_dir / "evaluation")).read("scores").count() == 365


@pytest.mark.parametrize("task", ["prepare", "vocab", "train", "infer"])
def test_task_exits_with_error_when_input_is_missing(config, task):
    with pytest.raises(SystemExit, match=f"clickmill {task}: .*work.* holds no"):
        main([task, config])


def test_new_files_are_validated_ingested_and_profiled(spark, config, tmp_path):
    scratch_root = posixpath.dirname(new_scratch_path(spark, "test"))
    scratch_before = folders.children(spark, scratch_root)
    for task in ("ingest", "refresh"):
        main([task, config])
    write(
        tmp_path / "logs/part01/raw/part-late.txt", ["1\t4\tgood", "7\t4\tgood", "1\t4"]
    )
    for task in ("ingest", "refresh", "validate"):
        main([task, config])
    for name in ("ingested", "validated"):
        store = Store(spark, str(tmp_path / "work" / name))
        assert (store.read("accepted").count(), store.read("quarantine").count()) == (
            361,
            2,
        )
    deliveries_df = Store(spark, str(tmp_path / "work" / "profile")).read("deliveries")
    actual = sorted(deliveries_df.select("shard", "total", "last_delivery").collect())
    assert actual == [(0, 120, 1), (1, 123, 2), (2, 120, 1)]
    assert folders.children(spark, scratch_root) == scratch_before


def test_refresh_reads_only_changed_shards_and_drops_removed_shards(
    spark, config, tmp_path
):
    main(["refresh", config])
    write(tmp_path / "logs/part00/raw/part.txt", [])
    write(tmp_path / "logs/part05/raw/part.txt", ["1\t4\tgood"])
    main(["refresh", config])
    counts_df = Store(spark, str(tmp_path / "work" / "profile")).read("counts")
    assert sorted(counts_df.select("shard", "total").collect()) == [
        (1, 120),
        (2, 120),
        (5, 1),
    ]

    changed_df = read_impressions(spark, load_config(config)).filter("shard IN (0, 5)")
    changed_df.collect()
    scan = changed_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1


def test_encode_writes_folds_and_feature_layout(spark, config, tmp_path):
    main(["encode", config, "--work-dir", str(tmp_path / "elsewhere")])
    output_dir = published(spark, tmp_path / "elsewhere" / "encoded")
    assert json.loads((output_dir / "layout.json").read_text()) == {
        "numeric_fields": ["visits"],
        "categorical_fields": ["site"],
        "field_count": 2,
        "widths": {"visits": 1, "site": 3},
        "total_width": 4,
    }
    for fold in ("fold1", "fold2"):
        examples = brute_force.read_examples(output_dir / "folds" / fold)
        assert {tuple(sorted(example["features"][1][1:])) for example in examples} == {
            (0, 0, 1)
        }


def test_explore_stores_plot_data_tables(spark, config, tmp_path):
    main(["explore", config])
    store = Store(spark, str(tmp_path / "work" / "exploration"))
    expected_counts = {
        "triage": 2,
        "labels": 2,
        "statistics": 1,
        "histograms": 10,
        "top_tokens": 3,
    }
    assert {
        name: store.read(name).count() for name in expected_counts
    } == expected_counts


def test_split_preserves_row_order_across_shards(spark, table, tmp_path):
    log_dir, shards_dir, resharded_dir = (
        tmp_path / name for name in ("log", "shards", "again")
    )
    rows = [
        (i * 7, 99, i % 2, None, f"t\t{i}" if i == 3 else f"t {i}") for i in range(250)
    ]
    rows[204] = (*rows[204][:-1], "")
    schema = "row_id int, shard int, label int, n int, c string"
    table(rows[::-1], schema).write.parquet(str(log_dir))
    lines = [f"{i % 2}\t\tt {i}" for i in range(250)]
    lines[204] = "0\t\t"

    main(["split", str(log_dir), str(shards_dir), "--lines", "100"])
    assert read_shard_lines(shards_dir) == {
        f"part0{k}": lines[100 * k : 100 * k + 100] for k in range(3)
    }
    changed_df = spark.read.parquet(str(shards_dir / "changed_tokens"))
    assert changed_df.columns == ["row_id", "new_shard", "line_no", "field", "original"]
    assert sorted(changed_df.collect()) == [
        (21, 0, 4, "c", "t\t3"),
        (1428, 2, 5, "c", ""),
    ]
    main(
        [
            "split-text",
            str(shards_dir),
            "part*/raw/*.txt",
            str(resharded_dir),
            "--lines",
            "200",
        ]
    )
    assert read_shard_lines(resharded_dir) == {
        "part00": lines[:200],
        "part01": lines[200:],
    }


def test_convert_preserves_line_order_and_reports_rejected_lines(spark, tmp_path):
    write(
        tmp_path / "in/a.csv", ["title", "id;name", '2;"x;y"', "oops;z", "", "1;", "3"]
    )
    path_args = [str(tmp_path / "in"), "*.csv", str(tmp_path / "out")]
    schema_args = ["--names", "id", "name", "--types", "int64", "string"]
    main(["convert", *path_args, *schema_args, "--delimiter", ";", "--skip-lines", "2"])
    assert [path.name for path in (tmp_path / "out/records").glob("*.tfrecord")] == [
        "a.0.tfrecord"
    ]
    assert brute_force.read_examples(tmp_path / "out/records") == [
        {"id": ("int64", [2]), "name": ("bytes", [b"x;y"])},
        {"id": ("int64", [1])},
    ]
    rejected = {
        row["line_no"]: row["reason"]
        for row in read_json_rows(tmp_path / "out/rejected")
    }
    assert rejected == {4: "bad_number: id", 7: "field_count"}


def test_imports_tfrecords_with_inferred_schema(spark, tmp_path):
    examples = [
        {
            "id": ("int64", [1]),
            "tags": ("bytes", [b"a", b"b"]),
            "xy": ("float", [1, 2]),
        },
        {"id": ("int64", [2]), "tags": ("bytes", [])},
        {"id": ("float", [3])},
    ]
    (tmp_path / "in").mkdir()
    frames = (
        brute_force.frame_record(brute_force.encode_example(example))
        for example in examples
    )
    (tmp_path / "in" / "a").write_bytes(b"".join(frames))
    main(["import-records", str(tmp_path / "in"), str(tmp_path / "out")])
    store = Store(spark, str(tmp_path / "out"))
    expected = [("a", 1, 1, ["a", "b"], [1, 2]), ("a", 2, 2, [], None)]
    assert sorted(store.read("records").collect()) == expected
    assert store.read("faults").collect() == [("a", 3, "wrong_kind: id")]


def test_builds_learning_curves_from_metric_files(spark, tmp_path):
    for file_index, line in ((10, "0.4,0.8"), (2, "0.6,0.7"), (3, ",0.9")):
        write(
            tmp_path / f"runs/first/fold0/history/history{file_index}.csv",
            [line, "0.1,1.0"],
        )
    main(["curves", str(tmp_path / "runs"), str(tmp_path / "curves")])
    curves_df = spark.read.parquet(str(tmp_path / "curves")).select(
        "point", "loss", "max_auc"
    )
    assert sorted(curves_df.collect()) == [(1, 0.6, 0.8), (2, 0.4, 0.8)]
