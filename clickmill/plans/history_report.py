"""Build learning curves from the metric history files written by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickmill.functions import parsing
from clickmill.functions.sql import named_expressions, literal, with_expressions

# Matches a history file path and captures the run name, fold and file number.
HISTORY_FILE_PATTERN = r"([^/]+)/fold([0-9]+)/history/history([0-9]+)\.csv"
FILES_PER_CURVE = 51


def learning_curves(
    lines: DataFrame, files_per_curve: int = FILES_PER_CURVE
) -> DataFrame:
    """Return one point per history file for each run and fold, with the curve's best loss and AUC.

    Each curve uses the first line (``loss,auc``) of its lowest-numbered files. A file without a
    finite loss produces no point but still counts toward ``files_per_curve``.
    """

    def extract_path_group(group_index: int) -> str:
        return f"regexp_extract(path, {literal(HISTORY_FILE_PATTERN)}, {group_index})"

    def parse_first_line_value(index: int) -> str:
        value = parsing.parse(
            f"get(split(line, ','), {index})", "double", parsing.LENIENT_NUMBER_PATTERN
        )
        return f"max(if(line_no = 1, {value}, NULL))"

    file_metrics = (
        lines.filter(parsing.matches("path", HISTORY_FILE_PATTERN))
        .groupBy("path")
        .agg(
            *named_expressions(
                loss=parse_first_line_value(0), auc=parse_first_line_value(1)
            )
        )
    )
    history = with_expressions(
        file_metrics,
        run_name=extract_path_group(1),
        fold=f"try_cast({extract_path_group(2)} AS int)",
        file_no=f"try_cast({extract_path_group(3)} AS bigint)",
    )
    curve_window = "PARTITION BY run_name, fold"
    row_number_expr = (
        f"row_number() OVER ({curve_window} ORDER BY file_no NULLS LAST, path)"
    )
    points = with_expressions(history, place=row_number_expr).filter(
        f"place <= {files_per_curve}"
    )
    return points.filter("loss IS NOT NULL").selectExpr(
        "run_name",
        "fold",
        f"{row_number_expr} AS point",
        "file_no",
        "loss",
        "auc",
        f"min(loss) OVER ({curve_window}) AS min_loss",
        f"max(auc) OVER ({curve_window}) AS max_auc",
    )


def best_metrics_by_run(curves: DataFrame) -> DataFrame:
    """Return each run's fold and point counts, and its lowest loss and highest AUC across folds."""
    aggregations = named_expressions(
        folds="count_if(point = 1)",
        points="count(*)",
        min_loss="min(loss)",
        max_auc="max(auc)",
    )
    return curves.groupBy("run_name").agg(*aggregations)
