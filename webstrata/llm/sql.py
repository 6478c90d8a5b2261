"""What the queries with an exact result should return, as DuckDB SQL over the same tables. The tests compare them."""

WARC_ROUND_TRIP = r"""
WITH hashed AS (
    SELECT page_id, url, coalesce(html, '') AS payload, sha1(payload) AS digest,
           nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digest, i // 8 * 10 + 1, 10))::BIGINT >> (35 - i % 8 * 5)) & 31)
           ] FOR i IN range(32)
       ], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       coalesce(replace(url, ' ', '%20'), 'about:blank') AS url
FROM hashed
"""

BENCHMARK_CONTAMINATION = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT own.id, item.id::VARCHAR AS item_id, unnest(range(own.start, own.start + own.width)) AS word
    FROM windows AS own JOIN windows AS item USING (phrase) WHERE item.is_item AND NOT own.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""

SUBSTRING_DEDUP = r"""
WITH bytes AS (
    SELECT doc_id, generate_subscripts(pairs, 1) AS place, unnest(pairs) AS byte
    FROM (SELECT doc_id, regexp_extract_all(hex(text), '..') AS pairs FROM documents)
), windows AS (
    SELECT doc_id, unnest(range(1, octet_length(data) - 48)) AS place,
           unnest([data[i:i + 49] FOR i IN range(1, octet_length(data) - 48)]) AS content
    FROM (SELECT doc_id, encode(text) AS data FROM documents)
), repeats AS (
    SELECT doc_id, place, place AS start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), marked AS (
    SELECT doc_id, place, byte,
           coalesce(place - max(start) OVER (PARTITION BY doc_id ORDER BY place) < 50, false) AS gone
    FROM bytes LEFT JOIN repeats USING (doc_id, place)
), runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM marked
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, component_id, count(other) AS n_links
FROM sizes JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN links USING (doc_id) GROUP BY ALL
"""

QUALITY_RULES = r"""
WITH worded AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 4)) AS start,
           unnest([array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(len(words) - 4)]) AS phrase
    FROM worded
), repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(start, start + 5))))) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1) GROUP BY doc_id
), lines AS (
    SELECT *, regexp_replace(lower(trim(regexp_replace(line, '[\x20\x09-\x0D]+', ' ', 'g'), ' ')), '\d+', '0', 'g')
              AS plain
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM worded) WHERE plain <> ''
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, plain) AS n_docs,
           n_docs > 20 OR n_docs >= 5 AND 100 * n_docs > 30 * count(DISTINCT doc_id) OVER (PARTITION BY source) AS gone
    FROM lines
), by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_equal, count(*) FILTER (gone) AS n_gone,
           sum(length(line) + 1) FILTER (gone) AS lost
    FROM counted GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(n_equal, 0) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           coalesce(n_gone, 0) AS n_boilerplate_lines,
           coalesce(length(body) - lost < 30 OR 100 * lost > 80 * length(body), false) AS depleted
    FROM worded LEFT JOIN repeats USING (doc_id) LEFT JOIN by_lines USING (doc_id)
)
SELECT * EXCLUDE (n_boilerplate_lines, depleted), NOT (base_failed OR depleted) AS kept, n_boilerplate_lines, depleted
FROM judged
"""
