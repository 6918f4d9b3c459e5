"""Streaming jobs. Each takes a streaming DataFrame and a store path, and returns the query.

Late data is never dropped, so none of the jobs uses a watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickmill.config import JobConfig
from clickmill.functions.parsing import is_blank
from clickmill.functions.sql import named_expressions, quote, with_expressions
from clickmill.models.scoring import Scorer
from clickmill.operators.click_history import CLICK_COUNTS, VALID_IMPRESSION_FILTER
from clickmill.operators.counting import field_name, unpivot
from clickmill.operators.joins import prefilter_by_keys
from clickmill.operators.vocabulary import extract_tokens
from clickmill.plans.convert import validate_and_store_lines
from clickmill.plans.inputs import log_schema
from clickmill.sources.delimited import LOG_FILE_PATTERN
from clickmill.sources.lines import stream_lines
from clickmill.sources.store import Append, OverwritePartitions, Store
from clickmill.sources.workspace import cached
from clickmill.spec import FeatureSpec
from clickmill.streaming.runner import start_stream

SHARDS_PER_PART = 100
_TOKEN_KEY_COLUMNS = ["field", "token"]


def run_ingest(spark: SparkSession, config: JobConfig) -> None:
    """Ingest log files that arrived since the last run, processing each line exactly once."""
    lines_df = stream_lines(spark, config.input, LOG_FILE_PATTERN)
    schema = log_schema(spark, config)
    ingest_logs(
        lines_df, config.folder("ingested"), schema, config.roles.label
    ).awaitTermination()


def ingest_logs(
    lines_df: DataFrame,
    path: str,
    schema: StructType,
    label: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid log lines to ``accepted`` and all other non-blank lines to ``quarantine``."""

    def process_batch(store: Store, batch_df: DataFrame, **notes) -> None:
        validate_and_store_lines(store, batch_df, schema, label, **notes)

    return start_stream(
        lines_df.filter(f"NOT {is_blank('line')}"), path, process_batch, every=every
    )


def profile_numeric_features(
    impressions_df: DataFrame, path: str, spec: FeatureSpec, every: str | None = None
) -> StreamingQuery:
    """Maintain ``profile``: label counts and running statistics per shard and numeric feature."""
    aggregations = {
        "total": "count(*)",
        "clicked": f"count_if({quote(spec.label)} = 1)",
        "non_clicked": f"count_if({quote(spec.label)} = 0)",
        "nulls": "count_if(value IS NULL)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean": "avg(value)",
        "stddev": "stddev_samp(value)",
    }
    stats_df = (
        unpivot(impressions_df, [*map(quote, spec.numbers)], ["shard", spec.label])
        .groupBy("shard", "field_no")
        .agg(*named_expressions(aggregations))
        .select(
            "shard", *named_expressions(field=field_name(spec.numbers)), *aggregations
        )
    )

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(
            updates_df, ["shard", "field"], "left_anti"
        ).unionByName(updates_df)

    def process_batch(store: Store, batch_df: DataFrame, **notes) -> None:
        store.merge(
            "profile", batch_df, f"shard div {SHARDS_PER_PART}", upsert, **notes
        )

    return start_stream(stats_df, path, process_batch, "update", every)


def collect_new_tokens(
    impressions_df: DataFrame,
    path: str,
    vocabulary_df: DataFrame,
    fields: Sequence[str],
    key_col: str,
    every: str | None = None,
) -> StreamingQuery:
    """Collect out-of-vocabulary tokens; use :func:`new_tokens` to read them.

    Each batch appends only its own counts, which are summed during compaction.
    """
    aggregations = {
        "row_count": "count(*)",
        f"first_{key_col}": f"min({quote(key_col)})",
    }

    def process_batch(store: Store, batch_df: DataFrame, **notes) -> None:
        # Pre-aggregate so the join sees one row per token, regardless of token frequency.
        grouped_tokens = extract_tokens(batch_df, fields, [key_col]).groupBy(
            _TOKEN_KEY_COLUMNS
        )
        with cached(grouped_tokens.agg(*named_expressions(aggregations))) as counts:
            oov_df = counts.join(
                prefilter_by_keys(counts.select(_TOKEN_KEY_COLUMNS), vocabulary_df),
                _TOKEN_KEY_COLUMNS,
                "anti",
            )
            store.commit(
                {"new_tokens": Append(oov_df, condense=_aggregate_token_counts)},
                **notes,
            )

    return start_stream(impressions_df, path, process_batch, every=every)


def new_tokens(store: Store) -> DataFrame:
    """Return one row per collected token, with its row count and minimum key."""
    return _aggregate_token_counts(store.read("new_tokens"))


def _aggregate_token_counts(counts: DataFrame) -> DataFrame:
    key_col = counts.columns[-1]
    aggregations = named_expressions(
        {"row_count": "sum(row_count)", key_col: f"min({quote(key_col)})"}
    )
    return counts.groupBy(_TOKEN_KEY_COLUMNS).agg(*aggregations)


def score_impressions(
    impressions_df: DataFrame, path: str, scorer: Scorer, every: str | None = None
) -> StreamingQuery:
    """Append the click probability of every impression to ``predictions``."""

    def process_batch(store: Store, batch_df: DataFrame, **notes) -> None:
        scored_df = scorer.probabilities(batch_df).selectExpr(
            quote(scorer.key), "score AS predicted"
        )
        store.commit({"predictions": Append(scored_df)}, **notes)

    return start_stream(impressions_df, path, process_batch, every=every)


def aggregate_hourly_click_rates(
    log_df: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``click_rates`` per hour shown, channel and position, deduplicating impressions.

    Duplicates can arrive at any time, so processed IDs are saved to ``counted`` in the same commit.
    A batch reads IDs and overwrites rates only for the date partitions its impressions fall in.
    """
    group_cols = ("hour_start", "channel_id", "ad_position")
    day_expr = "nvl(string(date(hour_start)), 'none')"
    hour_expr = (
        "timestampadd(HOUR, hour(shown_at), cast(date(shown_at) AS timestamp_ntz))"
    )
    valid_df = with_expressions(
        log_df.filter(VALID_IMPRESSION_FILTER), hour_start=hour_expr
    )
    aggregations = {"imp": "sum(imp)", "clk": "sum(clk)", "ctr": "sum(clk) / sum(imp)"}

    def process_batch(store: Store, batch_df: DataFrame, **notes) -> None:
        with cached(batch_df.distinct()) as new_df:
            days = [day for (day,) in new_df.selectExpr(day_expr).distinct().collect()]
            if "counted" in store:
                seen_ids_df = prefilter_by_keys(
                    new_df.select("impression_id"), store.read("counted", days)
                )
                new_df = new_df.join(seen_ids_df, "impression_id", "anti")
            counts = new_df.groupBy(*group_cols).agg(*named_expressions(CLICK_COUNTS))
            if "counted" in store:
                counts = counts.unionByName(store.read("click_rates", days).drop("ctr"))
            rates_write = OverwritePartitions(
                counts.groupBy(*group_cols).agg(*named_expressions(aggregations)),
                day_expr,
            )
            ids_write = Append(new_df.select("impression_id", "hour_start"), day_expr)
            store.commit({"click_rates": rates_write, "counted": ids_write}, **notes)

    return start_stream(
        valid_df.select("impression_id", "clicked", *group_cols),
        path,
        process_batch,
        every=every,
    )
