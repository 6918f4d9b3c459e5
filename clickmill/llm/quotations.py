"""Reconstruct reply threads from messages that quote each other, using only Spark SQL.

Lines are parsed into quote levels, and the passages at each level are normalised and hashed. Quoted
passages are joined by hash to the messages where they first appeared. Each message is then linked
as a reply to the one it quotes, and the quoted text is removed.

Text is parsed map-side, and only hashes are shuffled until the reply links are resolved. No step
loads a whole conversation into one task or compares its messages pairwise: messages are numbered in
slices, each passage is aggregated to its earliest source before the join, and threads are resolved
by pointer doubling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    greatest,
    inline,
    instr,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from clickmill.functions.sql import named_expressions, quote
from clickmill.operators.joins import attach
from clickmill.operators.ordering import with_position
from clickmill.sources.workspace import materialize

QUOTE_PREFIX_PATTERN = r"^[ \t]*+>[ \t>]*+"
# Matches attribution lines such as "On Monday, Kim wrote:", which belong to the following quote.
ATTRIBUTION_PATTERN = r"(?i)\b(wrote|writes|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
# Message key: the conversation id, wrapped in a struct for null-safe joins, and the message number.
_MESSAGE_KEY = ["scope", "no"]
# Message key before numbering: the conversation, plus the turn and a content hash.
_SENT_KEY = ["scope", "sent"]


def thread_messages(
    messages: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Link each message to the one it replies to and strip its quoted text.

    Returns ``conv_id``, ``turn``, ``role``, the ``text`` without quotes, and:

    - ``message``: the zero-based message number within the conversation, ordered by ``turn``;
    - ``parent`` and ``quote_depth``: the earlier message contributing most to the shallowest
      traceable quote level, and that level; if there is none, the previous message and null;
    - ``thread`` and ``position``: the first reply to a message continues its thread, and each later
      reply starts a new thread, identified by that reply's message number.

    Duplicate rows are dropped. Null conversation ids form one conversation, null turns sort first,
    and ties on turn are broken by content hash. Null text is treated as empty, and a null role
    stays null. Other columns are ignored.
    """
    normalized = messages.selectExpr(
        f"named_struct('id', {quote(conversation)}) AS scope",
        f"{quote(turn)} AS turn",
        f"string({quote(role)}) AS role",
        f"coalesce(string({quote(text)}), '') AS text",
    )
    sort_key = expr(
        "struct(turn, xxhash64(role, role IS NULL, text) AS digest) AS sent"
    )
    split = normalized.select(
        "scope", sort_key, "role", _parse_lines(col("text")).alias("lines")
    )
    content_cols = {
        "text": _strip_quotes(col("lines")),
        "passages": _passages(col("lines")),
    }
    parsed = materialize(split.withColumns(content_cols).drop("lines"), "messages")
    hashed = parsed.select(*_SENT_KEY, "passages").dropDuplicates(_SENT_KEY)
    numbered = with_position(materialize(hashed, "hashes"), ["sent"], ["scope"], "no")
    numbered = materialize(numbered, "numbered")

    previous = when(col("no") > 0, col("no") - 1)
    links = numbered.drop("passages").join(
        _find_quoted_parents(numbered), _MESSAGE_KEY, "left"
    )
    links = materialize(
        links.withColumn("parent", coalesce("parent", previous)), "replies"
    )
    texts = parsed.drop("passages").dropDuplicates(_SENT_KEY)
    return texts.join(
        links.join(_assign_threads(links), _MESSAGE_KEY), _SENT_KEY
    ).select(
        col("scope.id").alias("conv_id"),
        "sent.turn",
        "role",
        "text",
        col("no").alias("message"),
        "parent",
        "quote_depth",
        "thread",
        "position",
    )


def conversations(threaded: DataFrame, max_messages: int = 512) -> DataFrame:
    """Aggregate the output of :func:`thread_messages` into one row per thread, in reply order.

    ``answers`` is the parent of the first message, if any. ``turns`` lists the messages' turns, and
    ``chat`` renders each message as ``<|role|>``, its content and ``<|end|>`` on separate lines.
    Threads longer than ``max_messages`` are split into multiple rows, numbered by ``part``.
    """
    role_tag = concat(lit("<|"), coalesce("role", lit("unknown")), lit("|>"))
    formatted = concat_ws("\n", role_tag, "text", lit("<|end|>")).alias("formatted")
    messages = sort_array(collect_list(struct("position", "parent", "turn", formatted)))
    return (
        threaded.groupBy(
            "conv_id", "thread", expr(f"position DIV {max_messages:d} AS part")
        )
        .agg(messages.alias("messages"), count("quote_depth").alias("n_quoting"))
        .selectExpr(
            "conv_id",
            "thread",
            "part",
            "messages[0].parent AS answers",
            "bigint(size(messages)) AS n_messages",
            "n_quoting",
            "messages.turn AS turns",
            "array_join(messages.formatted, '\\n') AS chat",
        )
    )


def _parse_lines(text: Column) -> Column:
    """Parse each line into its quote ``depth`` and unprefixed ``body`` (null for attributions)."""

    def parse_line(line: Column) -> Column:
        prefix = regexp_extract(line, QUOTE_PREFIX_PATTERN, 0)
        depth = length(translate(prefix, " \t", ""))
        return struct(
            depth.alias("depth"),
            regexp_replace(line, QUOTE_PREFIX_PATTERN, "").alias("body"),
        )

    def clear_attributions(lines: Column) -> Column:
        def clear_if_attribution(line: Column, i: Column) -> Column:
            next_line = get(lines, i + 1)
            line_after_next = get(lines, i + 2)
            depth_after_blank = when(
                trim(next_line["body"]) == "", line_after_next["depth"]
            )
            precedes_quote = (
                greatest(next_line["depth"], depth_after_blank) > line["depth"]
            )
            is_attribution = precedes_quote & line["body"].rlike(ATTRIBUTION_PATTERN)
            return line.withField(
                "body", when(is_attribution, None).otherwise(line["body"])
            )

        return transform(lines, clear_if_attribution)

    return _evaluate_once(
        transform(F.split(text, r"\r?\n"), parse_line), clear_attributions
    )


def _strip_quotes(lines: Column) -> Column:
    """Join unquoted lines, dropping blanks after a removed line and trimming outer whitespace."""

    def should_keep(line: Column, i: Column) -> Column:
        previous = get(lines, i - 1)
        follows_removed = (i > 0) & (
            (previous["depth"] > 0) | previous["body"].isNull()
        )
        return (line["depth"] == 0) & ~(follows_removed & (trim(line["body"]) == ""))

    return btrim(array_join(F.filter(lines, should_keep)["body"], "\n"), lit(" \t\r\n"))


def _passages(lines: Column) -> Column:
    """Return the ``depth``, ``passage`` hash and ``length`` of each line and each sentence.

    Sentences can span the lines of a paragraph, so they still match after the text is rewrapped.
    """

    def unwrap_line(line: Column, i: Column) -> Column:
        previous = get(lines, i - 1)
        is_continuation = (previous["depth"] == line["depth"]) & (
            trim(previous["body"]) != ""
        )
        paragraph_prefix = concat(lit("\n"), line["depth"].cast("string"), lit(" "))
        return concat(
            when(is_continuation, " ").otherwise(paragraph_prefix), line["body"]
        )

    def split_sentences(paragraph: Column) -> Column:
        depth = substring_index(paragraph, " ", 1).try_cast("int").alias("depth")
        sentences = F.split(substr(paragraph, instr(paragraph, " ")), r"[.!?]\s")
        return transform(sentences, lambda body: struct(depth, body.alias("body")))

    def hash_passage(passage: Column) -> Column:
        return _evaluate_once(
            regexp_replace(lower(passage["body"]), r"[^\p{L}\p{N}]+", ""),
            lambda normalized: struct(
                passage["depth"].alias("depth"),
                xxhash64(normalized).alias("passage"),
                length(normalized).alias("length"),
            ),
        )

    paragraphs = F.split(array_join(transform(lines, unwrap_line), ""), "\n")
    passages = concat(lines, flatten(transform(paragraphs, split_sentences)))
    return F.filter(
        transform(passages, hash_passage), lambda passage: passage["length"] > 0
    )


def _find_quoted_parents(numbered: DataFrame) -> DataFrame:
    """Find the ``parent`` and ``quote_depth`` of each message that quotes an earlier one.

    Each passage counts towards its earliest source message, weighted by its length divided by its
    number of unquoted occurrences.
    """
    passages = numbered.select(*_MESSAGE_KEY, inline("passages"))
    source = "if(depth = 0, no, NULL)"
    aggs = named_expressions(
        source=f"min({source})", written=f"count({source})", deepest="max(depth)"
    )
    originals = (
        passages.groupBy("scope", "passage")
        .agg(*aggs)
        .filter("written > 0 AND deepest > 0")
    )
    originals = materialize(originals.drop("deepest"), "originals")
    quotes = attach(passages.filter("depth > 0"), originals, ["scope", "passage"])
    best_match = F.max(struct(-col("depth"), "weight", "source", "depth"))
    return (
        quotes.filter("source < no")
        .groupBy(*_MESSAGE_KEY, "depth", "source")
        .agg(F.sum(expr("1000L * length DIV written")).alias("weight"))
        .groupBy(_MESSAGE_KEY)
        .agg(
            best_match["source"].alias("parent"),
            best_match["depth"].alias("quote_depth"),
        )
    )


def _assign_threads(links: DataFrame) -> DataFrame:
    """Assign each message a ``thread`` and ``position``; only a first reply continues a thread."""
    replies = links.filter("parent IS NOT NULL").groupBy("scope", "parent")
    first_replies = replies.agg(F.min("no").alias("no"))
    state = (
        links.select(_MESSAGE_KEY)
        .join(first_replies, _MESSAGE_KEY, "left")
        .selectExpr(
            *_MESSAGE_KEY,
            "coalesce(parent, no) AS thread",
            "bigint(parent IS NOT NULL) AS position",
        )
    )
    state, stride = materialize(state, "threads"), 1
    # Pointer doubling: rows at the full stride may not be at the root yet, so follow the next pointer.
    while not (unresolved := state.filter(col("position") == stride)).isEmpty():
        ancestors = state.toDF("scope", "thread", "further", "distance")
        updated = unresolved.join(ancestors, ["scope", "thread"]).selectExpr(
            *_MESSAGE_KEY, "further AS thread", "position + distance AS position"
        )
        state = materialize(
            state.filter(col("position") < stride).unionByName(updated), "threads"
        )
        stride *= 2
    return state


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often a lambda references it."""
    return transform(array(value), func)[0]
