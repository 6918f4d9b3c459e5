"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

EMBEDDING_COMPONENTS_SQL = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT row_number() OVER () AS no, vec_id, [coalesce(x, 0)::DOUBLE FOR x IN embedding] AS v,
               list_count(embedding) = len(embedding)
               AND list_bool_and([isfinite(x) FOR x IN embedding])
               AND list_bool_or([x <> 0 FOR x IN embedding]) AS can_link
        FROM embeddings
    ), links AS MATERIALIZED (
        SELECT a.no, a.vec_id, b.vec_id AS other
        FROM usable a JOIN usable b ON a.no <> b.no
        WHERE CASE WHEN a.can_link AND b.can_link AND len(a.v) = len(b.v)
                   THEN list_cosine_similarity(a.v, b.v) >= 0.9 END
    ), reached(vec_id, other) AS (
        SELECT vec_id, vec_id FROM usable
        UNION
        SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
    ), components AS (
        SELECT vec_id, min(other) AS component_id FROM reached GROUP BY vec_id
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.no = usable.no) AS n_links,
           component_id, vec_id = component_id AS kept
    FROM usable JOIN components USING (vec_id)
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
    WITH docs AS MATERIALIZED (
        SELECT row_number() OVER () AS no, doc_id, {_WORDS_SQL} AS words FROM documents
    ), items AS (
        SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS width
        FROM benchmark
    ), windows AS MATERIALIZED (
        SELECT item, width, array_to_string(words[first:first + width - 1], ' ') AS passage
        FROM items, range(1, len(words) - width + 2) AS firsts(first) WHERE width > 0
    ), passages AS (
        SELECT no, unnest(range(1, len(words) - width + 2)) AS first,
               unnest([array_to_string(words[n:n + width - 1], ' ')
                       FOR n IN range(1, len(words) - width + 2)]) AS passage
        FROM docs, (SELECT DISTINCT width FROM windows)
    ), hits AS (
        SELECT no, item, unnest(range(first, first + width)) AS word
        FROM passages JOIN windows USING (passage)
    ), totals AS (
        SELECT no, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS items
        FROM hits GROUP BY no
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
           totals.no IS NOT NULL AS contaminated
    FROM docs LEFT JOIN totals ON totals.no = docs.no
"""
