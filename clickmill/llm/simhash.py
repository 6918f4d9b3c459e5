"""Near-duplicate document detection using SimHash fingerprints and deletion-variant signatures.

Fingerprints are split into ``k // 2 + 1`` segments, so any pair within Hamming distance k has a
segment that differs in at most one bit. Each distinct segment is indexed by its single-bit wildcard
variants. An equi-join on the variants finds matching segments, and the resulting candidate pairs
are verified against the full fingerprints.

Identical fingerprints are deduplicated before any join. Skewed buckets, where many distinct
fingerprints have matching segments, are linked exactly without enumerating all pairs; see
:func:`_link_skewed_buckets`.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from clickmill.functions.sql import quote
from clickmill.llm.components import connected_components
from clickmill.llm.texts import as_bytes, with_analysis
from clickmill.operators.joins import SMALL_BROADCAST_BYTES, attach
from clickmill.sources.workspace import materialize

FINGERPRINT_BITS = 64
SEED = 42
MAX_DISTANCE = 4
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)

_attach = functools.partial(attach, max_bytes=SMALL_BROADCAST_BYTES)


def with_fingerprint(
    docs: DataFrame, text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bitwise majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        digests = map(
            xxhash.xxh64_digest, map(b" ".join, shingles), itertools.repeat(SEED)
        )
        hashes = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 8)
        byte_counts = np.bincount(
            (hashes + 256 * np.arange(8)).ravel(), minlength=8 * 256
        )
        bit_counts = byte_counts.reshape(8, 256) @ _BYTE_TO_BITS
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
        )

    def analyze(texts: pa.Array) -> list:
        return [[compute_fingerprint(content) for content in as_bytes(texts)]]

    return with_analysis(docs, text, "fingerprint bigint", lambda: analyze)


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    crowd_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicates and return each row's ``key``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and a component's ID is its
    minimum key. Null and blank texts have fingerprint 0 and are linked normally. Duplicate input
    rows are preserved. Rows with a null key are linked but never supply the component ID. Other
    columns are ignored. ``crowd_size`` is the skew threshold; it affects the execution strategy,
    never the result.
    """
    inputs = docs.select(col(quote(key)).alias("id"), col(quote(text)).alias("text"))
    fingerprints = with_fingerprint(inputs, "text", shingle_words).drop("text")
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("id"), count("*").alias("n")
    )
    distinct = materialize(distinct, "distinct")
    edges = link_fingerprints(distinct, max_distance, crowd_size)
    components = connected_components(edges).toDF("fingerprint", "root")
    root_lookup = components.union(
        components.selectExpr("root AS fingerprint", "root").distinct()
    )
    # Rows with no duplicates or edges use their own key as component ID and need no lookup entry.
    members = distinct.join(root_lookup.hint("merge"), "fingerprint", "left")
    members = members.filter("root IS NOT NULL OR n > 1")
    members = materialize(
        members.withColumn("root", coalesce("root", "fingerprint")), "roots"
    )
    min_ids = materialize(
        members.groupBy("root").agg(F.min("id").alias("component_id")), "names"
    )
    component_lookup = _attach(members, min_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    joined = _attach(
        fingerprints, materialize(component_lookup, "classes"), ["fingerprint"]
    )
    component_id = coalesce("component_id", "id").alias("component_id")
    return joined.select(col("id").alias(key), "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", **settings: int
) -> DataFrame:
    """Keep the row with the smallest key in each component found by :func:`near_duplicates`.

    Null keys sort last, and ties are broken by a hash of the text. All columns are preserved.
    Full rows are shuffled only if the duplicates are too many to broadcast.
    """
    key_col = col(quote(key))
    text_col = col(quote(text))
    sort_key = struct(key_col.isNull(), key_col.alias("key"), xxhash64(text_col)).alias(
        "id"
    )
    components = near_duplicates(
        docs.select(sort_key, text_col.alias("text")), "id", **settings
    )
    keep_flags = components.groupBy("id", expr("id = component_id AS kept")).count()
    keep_flags = materialize(keep_flags.filter("NOT kept OR count > 1"), "copies")
    flagged = _attach(
        docs.select(sort_key, struct("*").alias("row")), keep_flags, ["id"]
    )
    deduplicated = flagged.filter("kept IS NULL").select("row")
    if not keep_flags.filter("kept").isEmpty():
        canonical_rows = (
            flagged.filter("kept").groupBy("id").agg(min_by("row", to_json("row")))
        )
        deduplicated = deduplicated.union(canonical_rows.drop("id"))
    return deduplicated.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, crowd_size: int
) -> DataFrame:
    """Return enough edges to connect all fingerprints within Hamming distance ``max_distance``.

    The ``fingerprint`` column must be unique. Some pairs may be connected only transitively.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    bit_offsets = (
        np.linspace(0, FINGERPRINT_BITS, max_distance // 2 + 2).astype(int).tolist()
    )
    masks = [
        _bitmask_literal(range(start, end))
        for start, end in itertools.pairwise(bit_offsets)
    ]
    values = ", ".join(f"fingerprint & {mask}" for mask in masks)
    segments = fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({values})) AS (no, value)"
    )
    counts = materialize(segments.groupBy("no", "value").count(), "segments")
    matches = _match_segments(counts, bit_offsets).withColumn(
        "crowded", col("count") > crowd_size
    )
    matches = materialize(matches, "segment-matches")

    skew_flags = (
        matches.selectExpr("no", "explode(array(low, high)) AS value", "crowded")
        .groupBy("no", "value")
        .agg(
            F.max("crowded").alias("in_crowd"), F.min("crowded").alias("only_in_crowds")
        )
    )
    candidates = _attach(segments, materialize(skew_flags, "routes"), ["no", "value"])
    candidates = materialize(
        candidates.filter("in_crowd IS NOT NULL"), "segment-holders"
    )
    non_skewed = candidates.filter("NOT only_in_crowds").select(
        "no", "value", "fingerprint"
    )
    verified = (
        matches.filter("NOT crowded")
        .join(non_skewed.toDF("no", "low", "one"), ["no", "low"])
        .join(non_skewed.toDF("no", "high", "other"), ["no", "high"])
        .filter(
            f"(low != high OR one < other) AND bit_count(one ^ other) <= {max_distance}"
        )
    )
    skewed = candidates.filter("in_crowd").select("fingerprint").distinct()
    return verified.select("one", "other").union(
        _link_skewed_buckets(skewed, max_distance)
    )


def _match_segments(counts: DataFrame, bit_offsets: list[int]) -> DataFrame:
    """Return segment pairs (``low``, ``high``) at most one bit apart, with fingerprint counts.

    Each variant matches at most two segment values, so this join has no hot keys.
    """
    bounds = lit(bit_offsets)
    wildcards = sequence(bounds[col("no")], bounds[col("no") + 1] - 1)
    variants = counts.withColumn("wildcard", explode(wildcards)).selectExpr(
        "no",
        "wildcard",
        "value & ~shiftleft(1L, wildcard) AS variant",
        "value",
        "count",
    )
    bit_unset = variants.filter("value = variant").select(
        "no", "wildcard", "variant", "count"
    )
    bit_set = variants.filter("value != variant").selectExpr(
        "wildcard", "variant", "count AS more"
    )
    one_bit_apart = bit_unset.join(bit_set, ["wildcard", "variant"]).selectExpr(
        "no",
        "variant AS low",
        "variant | shiftleft(1L, wildcard) AS high",
        "count + more AS count",
    )
    return one_bit_apart.union(
        counts.filter("count > 1").select("no", "value", "value", "count")
    )


def _link_skewed_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link nearby fingerprints with a meet-in-the-middle search, in linear work.

    Each fingerprint probes all bit patterns within ``ceil(max_distance / 2)`` bits. For each
    pattern, it links to the minimum fingerprint within ``floor(max_distance / 2)`` bits of that
    pattern. Window partitions are bounded by the number of probes per fingerprint: 65 at
    distance 2.
    """
    masks = [
        _bitmask_literal(bits)
        for num_bits in range((max_distance + 1) // 2 + 1)
        for bits in itertools.combinations(range(FINGERPRINT_BITS), num_bits)
    ]
    probes = fingerprints.selectExpr(
        "fingerprint", f"explode(array({', '.join(masks)})) AS flip"
    )
    candidate = expr(f"if(bit_count(flip) <= {max_distance // 2}, fingerprint, NULL)")
    representative = F.min(candidate).over(
        Window.partitionBy(expr("fingerprint ^ flip"))
    )
    return probes.select("fingerprint", representative.alias("host")).filter(
        "fingerprint != host"
    )


def _bitmask_literal(bits) -> str:
    """Return a signed 64-bit SQL literal with the given bits set."""
    return f"{np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)}L"
