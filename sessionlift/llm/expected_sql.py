"""Unoptimized DuckDB reference SQL for the expected results of the corpus queries. Assumes unique ids."""

DEDUPLICATED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split),
windows AS (
    SELECT doc_id, number, list(line) OVER three AS content, list(number) OVER three AS numbers
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
later AS (
    SELECT doc_id, numbers FROM windows WHERE len(content) = 3
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(numbers) AS number, true AS gone FROM later)
SELECT doc_id, count(number) AS n_lines, count(gone) AS n_removed,
    CASE WHEN count(number) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') END AS kept_text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
"""

DEDUPLICATED_SUBSTRINGS = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS number FROM split),
windows AS (
    SELECT doc_id, number, string_agg(word, ' ') OVER twenty AS content, count(*) OVER twenty AS size FROM words
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
later AS (
    SELECT doc_id, number AS start FROM windows WHERE size = 20
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS number, true AS gone FROM later)
SELECT doc_id, count(number) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY number) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS parts
    FROM documents
),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS number FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER four AS shingle FROM words
    WINDOW four AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY number = 1 OR count(*) OVER four = 4
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS partner FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, size AS n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS parts
    FROM texts
),
words AS (SELECT is_item, id, unnest(parts) AS word, generate_subscripts(parts, 1) AS number FROM split),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY number ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM words
),
phrases AS (SELECT id::VARCHAR AS item_id, ten AS phrase FROM windows WHERE is_item AND (number = 1 OR len(ten) = 10)),
hits AS (
    SELECT id, item_id, unnest(range(number, number + size)) AS hit
    FROM windows, (SELECT DISTINCT len(phrase) AS size FROM phrases), phrases
    WHERE NOT is_item AND ten[:size] = phrase AND len(ten) >= size
),
totals AS (SELECT id, count(DISTINCT hit) AS hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id)
SELECT id AS doc_id, len(parts) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id) WHERE NOT is_item
"""

MINED_NEGATIVES = """
WITH usable AS (
    SELECT vec_id, label, list_transform(embedding, lambda entry: floor(256 * entry::DOUBLE)) AS vector
    FROM embeddings WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_same,
        list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM usable a JOIN usable b ON a.vec_id % 50 = 0 AND a.vec_id != b.vec_id
),
positives AS (
    FROM scored WHERE is_same QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INTEGER AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.is_same AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""

EXACT_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
)
SELECT q.vec_id AS query_id, r.vec_id, list_inner_product(q.vector, r.vector) AS score
FROM usable q JOIN usable r ON q.vec_id % 20 = 0 AND q.vec_id != r.vec_id
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, r.vec_id) <= 20
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
compared AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM compared
"""
