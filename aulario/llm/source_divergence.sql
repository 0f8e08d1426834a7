-- How far the sources of each language are from one another, and the terms typical of each.
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term,
        1 + 1000000000::HUGEINT * (count(*) + 5) // sum(count(*) + 5) OVER (PARTITION BY lang)
            AS lang_share
    FROM uses
    GROUP BY lang, term
    HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, lang_share, count(doc) AS n_uses
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *,
        1 + 1000000000::HUGEINT * (n_uses + 5) // sum(n_uses + 5) OVER (PARTITION BY lang, source)
            AS share
    FROM counts
), distances AS (
    SELECT lang, own.source, other.source AS item, sum(abs(own.share - other.share)) AS value
    FROM shares AS own JOIN shares AS other USING (lang, term)
    GROUP BY ALL
), findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources
    JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, share - lang_share
    FROM shares
    WHERE n_uses > 0 AND share > lang_share
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 50
