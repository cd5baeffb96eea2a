"""DuckDB reference queries for the corpus jobs expressible in SQL. They use brute force and suit only small tables."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT row_number() OVER () AS row_no, vec_id,
           list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.row_no, q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERMS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WORD = r"'[^\x20\x09-\x0D]+'"

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id, {_TERMS} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i : i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0
), texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_TERMS} AS words FROM documents),
terms AS MATERIALIZED (SELECT row_no, unnest(words) AS term, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT row_no, place, width, string_agg(term, ' ') OVER (
        PARTITION BY row_no, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS phrase
    FROM terms, (SELECT DISTINCT width FROM windows)
), hit_words AS (
    SELECT row_no, item_id, unnest(range(place, place + width)) AS place FROM runs JOIN windows USING (width, phrase)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM hit_words GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON texts.row_no = hits.row_no
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all({_LOWER_CASE}, {_WORD}) AS words FROM documents
), terms AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS term, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(term, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS shingle
    FROM terms QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no),
links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.row_no AS a, y.row_no AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON a = x.row_no JOIN sizes y ON b = y.row_no
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)
), reached(row_no, doc_id) AS (
    SELECT row_no, doc_id FROM texts UNION SELECT b, doc_id FROM reached JOIN links ON row_no = a
)
SELECT texts.doc_id, coalesce(size, 0) AS n_shingles, min(reached.doc_id) AS component_id
FROM texts JOIN reached USING (row_no) LEFT JOIN sizes USING (row_no)
GROUP BY row_no, texts.doc_id, size
"""

REPEATED_PASSAGES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words
    FROM documents
), terms AS (
    SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS term, generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT *, CASE WHEN place + 49 <= n_words THEN
        string_agg(term, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    END AS passage
    FROM terms
), judged AS (
    SELECT *, passage IS NOT NULL AND coalesce(min(doc_id) OVER (PARTITION BY passage) < doc_id, false) AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM judged
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(term, ' ' ORDER BY place) AS text
    FROM covered WHERE NOT is_removed GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
"""
