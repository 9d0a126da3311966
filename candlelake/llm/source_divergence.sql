-- How the terms of every source depart from those of its language and of the language's other sources.
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
    FROM documents
), terms AS (
    SELECT document, lang, source,
           unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), vocabulary AS (
    SELECT lang, term, count(*) AS uses FROM terms GROUP BY lang, term HAVING count(DISTINCT document) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT s.lang, s.source, v.term, count(t.document) AS uses
    FROM sources s JOIN vocabulary v ON v.lang = s.lang
    LEFT JOIN terms t ON t.lang = s.lang AND t.source = s.source AND t.term = v.term
    GROUP BY s.lang, s.source, v.term
), shares AS (
    SELECT lang, source, term, uses,
           1 + (1000000000 * (uses + 1)::HUGEINT) // (sum(uses) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS p
    FROM counts
), lang_shares AS (
    SELECT lang, term, 1 + (1000000000 * (uses + 1)::HUGEINT) // (sum(uses) OVER (PARTITION BY lang) + count(*) OVER (PARTITION BY lang)) AS q
    FROM vocabulary
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) AS value
    FROM sources a JOIN sources b ON b.lang = a.lang AND b.source <> a.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM shares JOIN lang_shares USING (lang, term) WHERE uses > 0 AND p > q
), ranked AS (
    SELECT lang, source, part, item, value::BIGINT AS value,
           (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
    FROM found
)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 200
