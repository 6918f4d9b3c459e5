"""Click counts and click-through rates (CTR) of search ads by position, ad, channel and keyword.

COEC, clicks over expected clicks, divides an ad's clicks by the clicks an average ad would have
received in the same positions. It corrects for position bias.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.sql import named_expressions, literal, with_expressions
from clickmill.operators.counting import field_name, unpivot
from clickmill.operators.joins import LookupTable, attach
from clickmill.sources.workspace import materialize

KEY_COLUMNS = ("channel_id", "ad_id", "keyword")
# Grouping keys for the history features, indexed by feature name prefix.
AD_KEY_SETS = {
    "ad": ("ad_id",),
    "chnlxad": ("channel_id", "ad_id"),
    "adxkwd": ("ad_id", "keyword"),
    "chnlxadxkwd": ("channel_id", "ad_id", "keyword"),
}
POSITION_KEY_SETS = {
    "position": ("ad_position",),
    "chnlxposition": ("channel_id", "ad_position"),
}
VALID_IMPRESSION_FILTER = "clicked IN (0, 1) AND ad_position IS NOT NULL"
CLICK_COUNTS = {"imp": "count(*)", "clk": "sum(clicked)"}


def deduplicate_impressions(log_df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns and deduplicate, assuming rows that share an ID are identical."""
    return log_df.select("impression_id", *columns).distinct()


def get_valid_impressions(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of deduplicated impressions with a valid label and position."""
    return deduplicate_impressions(
        log_df.filter(VALID_IMPRESSION_FILTER), "clicked", *columns
    )


def position_click_rates(log_df: DataFrame) -> DataFrame:
    """Compute impressions, clicks and CTR per channel and position, plus overall position CTR."""
    keys = ("channel_id", "ad_position")
    counts = (
        get_valid_impressions(log_df, *keys)
        .groupBy(*keys)
        .agg(*named_expressions(CLICK_COUNTS))
    )
    return counts.join(_position_rates(counts), "ad_position").selectExpr(
        "channel_id",
        "ad_position",
        "imp",
        "clk",
        "clk / imp AS chnlxposition_ctr",
        "position_ctr",
    )


def click_history(log_df: DataFrame) -> DataFrame:
    """Compute impressions, clicks, CTR and COEC for every key in the four ad grouping sets."""
    columns = (*KEY_COLUMNS, "ad_position")
    counts = (
        get_valid_impressions(log_df, *columns)
        .groupBy(*columns)
        .agg(*named_expressions(CLICK_COUNTS))
    )
    counts = materialize(counts, "click-cells")

    def build_grouping_struct(name: str, key_columns: tuple[str, ...]) -> str:
        key_exprs = ", ".join(
            f"if({key in key_columns}, {key}, NULL) AS {key}" for key in KEY_COLUMNS
        )
        return f"struct({literal(name)} AS key_set, {key_exprs}, {_all_not_null(key_columns)} AS complete)"

    grouping_structs = ", ".join(
        build_grouping_struct(name, keys) for name, keys in AD_KEY_SETS.items()
    )
    return (
        attach(counts, _position_rates(counts), ["ad_position"])
        .selectExpr(f"inline(array({grouping_structs}))", "imp", "clk", "position_ctr")
        .filter("complete")
        .groupBy("key_set", *KEY_COLUMNS)
        .agg(
            *named_expressions(
                imp="sum(imp)",
                clk="sum(clk)",
                ctr="sum(clk) / sum(imp)",
                coec="try_divide(sum(clk), sum(imp * position_ctr))",
            )
        )
    )


def with_click_history(log_df: DataFrame) -> DataFrame:
    """Deduplicate impressions and add point-in-time history features as of the start of their day.

    An impression enters the history on the day after it was both shown and received, so neither
    its own label nor late-arriving data can leak into a feature.
    """
    key_sets = AD_KEY_SETS | POSITION_KEY_SETS
    impressions = materialize(log_df.dropDuplicates(), "impressions")
    keyed_df = with_expressions(
        impressions,
        {name: _composite_key(keys) for name, keys in key_sets.items()},
        _day="unix_date(date(shown_at))",
        _known_from="unix_date(date(greatest(shown_at, received_at))) + 1",
    )
    history = LookupTable(
        materialize(_history_by_day(keyed_df, list(key_sets)), "click-history")
    )
    requests = with_expressions(
        keyed_df, {name: f"concat(_day, ' ', {name})" for name in key_sets}
    )
    enriched_df = history.look_up(requests, list(key_sets), ["impression_id"])

    features = {}
    for name in key_sets:
        ctr_feature = {f"{name}_ctr": f"try_divide({name}.clk, {name}.imp)"}
        if name in AD_KEY_SETS:
            features |= {
                f"{name}_{metric}": f"nvl({name}.{metric}, 0)"
                for metric in CLICK_COUNTS
            }
            features |= ctr_feature | {
                f"{name}_coec": f"try_divide({name}.clk, {name}.expected)"
            }
        else:
            features |= ctr_feature
    return enriched_df.select(*log_df.columns, *named_expressions(features))


def _history_by_day(keyed_df: DataFrame, key_sets: list[str]) -> DataFrame:
    """Compute each key's counts and expected clicks as of the start of every day it was shown.

    Impressions are pre-aggregated by key, position and day, so even a hot key's window partitions
    hold only a few rows per position and calendar day.
    """
    keys = ["field_no", "value"]
    masked_df = with_expressions(
        keyed_df, ad_position=f"if({VALID_IMPRESSION_FILTER}, ad_position, NULL)"
    )
    daily_counts = (
        unpivot(masked_df, key_sets, ["ad_position", "clicked", "_day", "_known_from"])
        .filter("value IS NOT NULL")
        .groupBy(*keys, "ad_position", "_day", "_known_from")
        .agg(*named_expressions(CLICK_COUNTS))
    )
    prior_counts = materialize(
        _prior_counts_by_day(daily_counts, keys), "click-history-cells"
    )
    totals = (
        attach(prior_counts, _position_rates_by_day(keyed_df), ["ad_position", "_day"])
        .groupBy(*keys, "_day")
        .agg(
            *named_expressions(
                imp="sum(imp)", clk="sum(clk)", expected="sum(imp * position_ctr)"
            )
        )
    )
    return totals.selectExpr(
        f"{field_name(key_sets)} AS field",
        "concat(_day, ' ', value) AS token",
        "struct(imp, clk, expected) AS value",
    )


def _position_rates_by_day(keyed_df: DataFrame) -> DataFrame:
    """Compute each position's CTR as of the start of every day that has any impressions."""
    masked_df = with_expressions(
        keyed_df,
        ad_position=f"if({VALID_IMPRESSION_FILTER}, ad_position, NULL)",
        _all="0",
    )
    grouped = masked_df.groupBy("_all", "ad_position", "_day", "_known_from")
    prior_counts = _prior_counts_by_day(
        grouped.agg(*named_expressions(CLICK_COUNTS)), ["_all"]
    )
    return materialize(_position_rates(prior_counts, "_day"), "position-rates")


def _prior_counts_by_day(daily_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute a key's cumulative counts per position as of the start of every day it was shown."""
    observed_values = daily_counts.groupBy(*keys).agg(
        *named_expressions(
            days="collect_set(_day)", positions="collect_set(ad_position)"
        )
    )
    date_spine = observed_values.selectExpr(
        *keys, "days", "explode(positions) AS ad_position"
    ).selectExpr(*keys, "ad_position", "explode(days) AS _day", "true AS asked")
    increments = daily_counts.filter(
        "ad_position IS NOT NULL AND _known_from IS NOT NULL"
    ).selectExpr(
        *keys, "ad_position", "_known_from AS _day", "false AS asked", *CLICK_COUNTS
    )
    cumulative_window = Window.partitionBy(*keys, "ad_position").orderBy("_day")
    cumulative_sums = {
        metric: F.sum(metric).over(cumulative_window) for metric in CLICK_COUNTS
    }
    events = date_spine.unionByName(increments, allowMissingColumns=True)
    return events.withColumns(cumulative_sums).filter("asked AND imp > 0").drop("asked")


def _position_rates(counts: DataFrame, *by: str) -> DataFrame:
    return counts.groupBy("ad_position", *by).agg(
        *named_expressions(position_ctr="sum(clk) / sum(imp)")
    )


def _all_not_null(columns: tuple[str, ...]) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def _composite_key(columns: tuple[str, ...]) -> str:
    """Build SQL for an unambiguous, length-prefixed string key that is null if any column is."""
    parts = ", ".join(
        f"octet_length(string({column})), ':', {column}" for column in columns
    )
    return f"concat({parts})"
