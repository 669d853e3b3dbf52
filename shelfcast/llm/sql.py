"""DuckDB reference queries for the corpus jobs that produce exact results.

The queries compare all windows or vectors by brute force. They document the jobs and verify their
output on small tables, and are not intended for large datasets.
"""

REPEATED_BYTES = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(n_bytes)) AS place,
           unnest([bytes[start + 1:start + 50] FOR start IN range(n_bytes)]) AS ahead
    FROM texts
), windows AS (
    SELECT doc_id, place, ahead[1:1] AS byte,
           octet_length(ahead) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeats
    FROM places
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM windows
), runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM judged
)
SELECT doc_id, n_bytes,
       count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT gone), '')))
           AS kept_sha256
FROM (SELECT doc_id, n_bytes FROM texts) LEFT JOIN runs USING (doc_id)
GROUP BY doc_id, n_bytes
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word, len(words) AS n_words
    FROM texts
), phrases AS (
    SELECT *, string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
           ) AS ahead
    FROM places
), windows AS (
    SELECT doc_id, place, word,
           place + 35 <= n_words AND count(*) OVER (PARTITION BY ahead) > 1 AS repeats
    FROM phrases
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM windows
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

SIMILAR_EMBEDDINGS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector
    FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
      AND len([part FOR part IN embedding IF part != 0]) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one JOIN usable AS other ON one.vec_id != other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector)
               THEN list_cosine_similarity(one.vector, other.vector) >= 0.95 END
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT links.partner, reached FROM reachable JOIN links USING (vec_id)
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(reached) AS component_id,
       vec_id = component_id AS kept
FROM reachable
GROUP BY vec_id
"""
