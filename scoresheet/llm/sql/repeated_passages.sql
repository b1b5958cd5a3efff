WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS body FROM documents
), bytes AS (
    SELECT doc_id, unnest(range(1, octet_length(body) + 1)) AS place,
        unnest(list_transform(range(1, octet_length(body) + 1), lambda i: body[i:i + 49])) AS passage
    FROM texts
), marked AS (
    SELECT *, octet_length(passage) = 50 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM bytes
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM marked
), spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(passage[1:1]), '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN spans USING (doc_id) GROUP BY doc_id
