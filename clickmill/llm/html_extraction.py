"""Extract the main text of web pages by inferring host templates (Arasu and Garcia-Molina, 2003).

1. Parse each page into a sequence of tokens, distinguished by their position in the element tree.
2. A token's occurrence vector holds its count on every page of its host. Compare vectors using a
   hash that Spark sums page by page, so a host's pages are never collected in a single task.
3. Group frequent tokens with the same vector into equivalence classes. Validate their order and
   nesting on every page; the tokens that pass form the template.
4. Text outside the template fills its slots. Each page votes for the slot with the most content,
   and the slot that wins on most of its pages holds the article, even where comments are longer.

The pages themselves are shuffled only if the templates are too large to broadcast.
"""

from __future__ import annotations

import functools
import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    first,
    lower,
    regexp_extract,
    row_number,
    shiftright,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from clickmill.functions.sql import named_expressions, quote
from clickmill.llm.page_slots import Slots, find_main_content_slot, nest_classes
from clickmill.llm.page_tokens import is_markup, parse
from clickmill.llm.texts import as_bytes, utf8, with_analysis
from clickmill.operators.joins import attach
from clickmill.sources.workspace import materialize

# Minimum number and fraction of a host's distinct pages that must contain a frequent tag.
MARKUP_PAGES, MARKUP_SHARE = 2, 0.1
# Text needs higher thresholds, or a heavily duplicated article would be mistaken for boilerplate.
TEXT_PAGES, TEXT_SHARE = 4, 0.5
# A token stays in its class if at most this fraction of its pages contradict its order or nesting.
MAX_CONTRADICTION_RATIO = 0.05
_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
_EVIDENCE_TYPE = pa.struct(
    dict.fromkeys("host token around votes contradictions".split(), pa.int64())
)


def infer_templates(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Infer each host's template, returning one row per template token.

    ``host`` is a hash of the hostname. ``class`` is the first token of the equivalence class,
    ``rank`` the token's position in it, and ``around`` the enclosing class. ``support`` counts the
    distinct pages containing the token, and ``votes`` those where it opens the slot with the most
    content. Duplicate pages count once.
    """

    def tokenize_pages(sources: pa.Array) -> list:
        parsed = (
            parse(source.decode(errors="replace")) for source in as_bytes(sources)
        )
        return list(zip(*((page.tokens, Slots(page).credits()) for page in parsed)))

    pages_with_host = pages.select(
        _host_hash(url_col), utf8(html_col).alias("html")
    ).filter("host IS NOT NULL")
    schema = "tokens array<bigint>, credits array<bigint>"
    page_tokens = with_analysis(
        pages_with_host, "html", schema, lambda: tokenize_pages
    ).drop("html")
    page_tokens = materialize(page_tokens.distinct(), "page-tokens")
    classes = materialize(_equivalence_classes(page_tokens), "token-classes")
    host_classes = classes.groupBy("host").agg(
        _collect_as_json(array("token", "class", "rank"))
    )
    host_classes = materialize(host_classes.toDF("host", "classes"), "host-classes")
    sum_exprs = named_expressions(
        votes="sum(votes)", contradictions="sum(contradictions)"
    )
    evidence = (
        attach(page_tokens, host_classes, ["host"])
        .dropna()
        .mapInArrow(
            _aggregate_evidence,
            ", ".join(f"{name} bigint" for name in _EVIDENCE_TYPE.names),
        )
        .groupBy("host", "token")
        .agg(*sum_exprs, F.min("around").alias("around"))
    )
    candidates = classes.join(evidence, ["host", "token"])
    return candidates.filter(
        f"contradictions <= {MAX_CONTRADICTION_RATIO} * support"
    ).drop("contradictions")


def extract_main_text(
    pages: DataFrame,
    key_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    templates: DataFrame | None = None,
) -> DataFrame:
    """Return the key, URL and main ``text`` of every page.

    Templates are inferred from ``pages`` unless provided. The text contains the article's blocks in
    page order, one per line, with character references decoded and whitespace collapsed to single
    spaces. It is empty for a null page or one without an article. If a page has no host or is its
    host's only page, extraction uses its own markup alone. Duplicate rows are preserved, and other
    columns are ignored.
    """
    templates = (
        infer_templates(pages, url_col, html_col) if templates is None else templates
    )
    winning_slot = when(
        2 * col("votes") >= col("support"), array(-col("votes"), "token")
    )
    host_templates = templates.groupBy("host").agg(
        _collect_as_json(col("token")), _collect_as_json(winning_slot)
    )
    host_templates = materialize(
        host_templates.toDF("host", "template", "winners"), "templates"
    )
    input_df = pages.select(
        quote(key_col), quote(url_col), _host_hash(url_col), utf8(html_col)
    )
    input_df = input_df.toDF("id", "url", "host", "html")

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        @functools.lru_cache(maxsize=256)
        def parse_template(
            template_json: str | None, winners_json: str | None
        ) -> tuple[set[int], list[int]]:
            slots = [slot for _, slot in json.loads(winners_json or "[]")]
            return set(json.loads(template_json or "[]")), slots

        def extract_page_text(
            source: pa.Scalar, template_json: pa.Scalar, winners_json: pa.Scalar
        ) -> str:
            page = parse(source.as_py().decode(errors="replace"))
            return Slots(page).main_text(
                *parse_template(template_json.as_py(), winners_json.as_py())
            )

        for batch in batches:
            texts = map(
                extract_page_text, batch["html"], batch["template"], batch["winners"]
            )
            yield batch.select(["id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    schema = f"{input_df.select('id', 'url').schema.toDDL()}, text string"
    return (
        attach(input_df, host_templates, ["host"])
        .mapInArrow(extract_partition, schema)
        .toDF(key_col, url_col, "text")
    )


def _host_hash(url_col: str) -> Column:
    hostname = lower(
        regexp_extract(col(quote(url_col)).cast("string"), _HOST_PATTERN, 1)
    )
    return when(hostname != "", xxhash64(hostname)).alias("host")


def _collect_as_json(value: Column) -> Column:
    """Collect a host's values into a sorted JSON array.

    The size is bounded: a host's frequent tokens number at most ten times its mean tokens per page.
    """
    return to_json(sort_array(collect_list(value)))


def _equivalence_classes(page_tokens: DataFrame) -> DataFrame:
    """Group frequent tokens by occurrence vector, keeping multi-token classes that have a tag."""
    # Fingerprint each vector by summing two per-page hashes over the token's occurrences.
    page_hashes = [F.hash("tokens"), shiftright(xxhash64("tokens"), 32)]
    hashed_pages = page_tokens.select(
        "host", "tokens", page_hashes[0].alias("x"), page_hashes[1].alias("y")
    )
    occurrences = hashed_pages.select(
        "host", explode("tokens").alias("token"), "x", "y"
    )
    first_occurrences = page_tokens.selectExpr(
        "host", "posexplode(array_distinct(tokens)) AS (place, token)"
    )
    token_stats = (
        occurrences.unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy("host", "token")
        .agg(
            count("place").alias("support"),
            *(F.sum(c).alias(c) for c in ("x", "y", "place")),
        )
    )
    is_tag = is_markup(col("token"))
    shared_tokens = token_stats.filter(
        col("support") >= when(is_tag, MARKUP_PAGES).otherwise(TEXT_PAGES)
    )
    page_counts = materialize(page_tokens.groupBy("host").count(), "host-sizes")
    tokens_with_counts = attach(
        materialize(shared_tokens, "shared-tokens"), page_counts, ["host"]
    )
    min_fraction = when(is_tag, MARKUP_SHARE).otherwise(TEXT_SHARE)
    frequent_tokens = tokens_with_counts.filter(
        col("support") >= min_fraction * col("count")
    )

    class_window = Window.partitionBy("host", "x", "y", "support")
    ordered_window = class_window.orderBy("place", "token")
    classes = frequent_tokens.select(
        "host",
        "token",
        first("token").over(ordered_window).alias("class"),
        row_number().over(ordered_window).alias("rank"),
        "support",
        ((count("*").over(class_window) > 1) & F.max(is_tag).over(class_window)).alias(
            "is_large"
        ),
    )
    return classes.filter("is_large").drop("is_large")


def _aggregate_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate page votes, contradictions and class nesting within each batch."""

    @functools.lru_cache(maxsize=256)
    def parse_classes(classes_json: str) -> dict[int, tuple[int, int]]:
        return {
            token: (class_id, rank)
            for token, class_id, rank in json.loads(classes_json)
        }

    for batch in batches:
        sequence_counts, votes = Counter(), Counter()
        columns = (
            batch[name].to_numpy(False)
            for name in ("host", "tokens", "credits", "classes")
        )
        for host, tokens, credits, classes_json in zip(*columns):
            classes = parse_classes(classes_json)
            sequence_counts[
                host, classes_json, tuple(filter(classes.__contains__, tokens.tolist()))
            ] += 1
            votes[host, find_main_content_slot(credits.tolist(), classes)] += 1
        evidence = [
            (host, slot, None, num_pages, 0)
            for (host, slot), num_pages in votes.items()
        ]
        for (host, classes_json, token_sequence), num_pages in sequence_counts.items():
            invalid_tokens, parent_classes = nest_classes(
                token_sequence, parse_classes(classes_json)
            )
            for token in set(token_sequence):
                parent_class = parent_classes.get(parse_classes(classes_json)[token][0])
                evidence.append(
                    (
                        host,
                        token,
                        parent_class,
                        0,
                        num_pages * (token in invalid_tokens),
                    )
                )
        yield pa.RecordBatch.from_struct_array(pa.array(evidence, _EVIDENCE_TYPE))
