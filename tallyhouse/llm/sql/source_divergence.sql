-- Every source meets every kept term of its language, whether it uses the term or not.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
occurrences AS (
    SELECT document, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
kept AS (
    SELECT lang, term, count(*) AS uses
    FROM occurrences GROUP BY ALL HAVING count(DISTINCT document) >= 3
),
lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * (uses + 1) // sum(uses + 1) OVER (PARTITION BY lang) AS q
    FROM kept
),
counts AS (
    SELECT lang, source, term, q, count(document) AS uses
    FROM (SELECT DISTINCT lang, source FROM texts)
    JOIN lang_shares USING (lang)
    LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL
),
shares AS (
    SELECT *, 1 + 1000000000 * (uses + 1) // sum(uses + 1) OVER (PARTITION BY lang, source) AS p
    FROM counts
),
sources AS (SELECT DISTINCT lang, source FROM texts),
distances AS (
    SELECT lang, own.source, other.source AS item,
           sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM shares AS own JOIN shares AS other USING (lang, term)
    GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources
    JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
