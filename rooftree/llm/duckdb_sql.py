"""DuckDB SQL for the benchmark contamination job. The other jobs need a tokenizer, a hash or a model."""

BENCHMARK_HITS = r"""
WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)),
places AS (
    SELECT kind, id, len(words) AS n_words, unnest(range(1, len(words) + 1)) AS place,
           unnest([words[first:first + 9] FOR first IN range(1, len(words) + 1)]) AS ahead
    FROM texts),
windows AS (
    SELECT DISTINCT CAST(id AS VARCHAR) AS item, ahead AS terms
    FROM places WHERE kind = 'item' AND len(ahead) = least(n_words, 10)),
hits AS (
    SELECT id, item, unnest(range(place, place + len(terms))) AS place
    FROM places JOIN windows ON ahead[1] = terms[1] AND ahead[1:len(terms)] = terms
    WHERE kind = 'document')
SELECT id AS doc_id, any_value(n_words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE kind = 'document') LEFT JOIN hits USING (id)
GROUP BY id
"""
