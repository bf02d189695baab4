"""Brute-force DuckDB SQL reference implementations of the corpus queries that have exact results."""

from string import ascii_lowercase, ascii_uppercase

from shelfcast.llm.words import (
    ALPHANUMERIC_RULE,
    LETTERS_RULE,
    WHITESPACE_RULE,
    WordRule,
)


def _tokenize_sql(rule: WordRule) -> str:
    lowercased = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercased}, '{rule.pattern}')"


NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id,
        list_distinct([array_to_string(words[i:i + 1], ' ') FOR i IN range(1, len(words) + (len(words) = 1)::INTEGER)])
        AS shingles
    FROM (SELECT doc_id, {_tokenize_sql(WHITESPACE_RULE)} AS words FROM documents)
),
members AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS root FROM sets
    UNION SELECT other, root FROM reached JOIN links USING (doc_id) WHERE root < other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(root) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_tokenize_sql(ALPHANUMERIC_RULE)} AS words FROM documents),
windows AS MATERIALIZED (
    SELECT item_id, least(len(words), 13) AS length,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM (SELECT item_id, {_tokenize_sql(ALPHANUMERIC_RULE)} AS words FROM benchmark) WHERE len(words) > 0
),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs),
ahead AS (
    SELECT doc_id, start,
        list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM tokens
),
phrases AS (
    SELECT doc_id, start, array_to_string(words[:length], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT length FROM windows) ON length <= len(words)
),
hits AS (
    SELECT doc_id, count(DISTINCT position) AS hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + length)) AS position FROM phrases NATURAL JOIN windows)
    GROUP BY doc_id
),
terms AS MATERIALIZED (
    SELECT phrase, length, unnest(split(phrase, ' ')) AS word, unnest(range(length)) AS place
    FROM (SELECT DISTINCT phrase, length FROM windows)
),
tried AS (
    SELECT DISTINCT doc_id, phrase, start - place - unnest([0, 1]) AS origin
    FROM (FROM terms QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY strlen(word) DESC) = 1)
    JOIN tokens USING (word)
),
nearest AS (
    SELECT doc_id, phrase, length, origin, place, min(start) AS position
    FROM (SELECT *, origin + place + unnest([0, 1]) AS start FROM tried JOIN terms USING (phrase))
    JOIN tokens USING (doc_id, start, word)
    GROUP BY ALL
),
near_spans AS (
    SELECT doc_id, phrase, range(min(position), max(position) + 1) AS span FROM nearest
    GROUP BY doc_id, phrase, length, origin HAVING count(*) = length AND min(position - place) = origin
),
near AS (
    SELECT doc_id, count(DISTINCT position) AS near_words, count(DISTINCT item_id) AS near_items
    FROM (SELECT doc_id, item_id, unnest(span) AS position FROM near_spans JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
    coalesce(near_words, 0) AS n_near, coalesce(near_items, 0) AS n_near_items
FROM docs LEFT JOIN hits USING (doc_id) LEFT JOIN near USING (doc_id)
"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < largest, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', largest, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS largest FROM pages)
"""

SOURCE_DIVERGENCE = f"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, {_tokenize_sql(LETTERS_RULE)} AS terms FROM documents
),
uses AS MATERIALIZED (SELECT doc_id, lang, source, unnest(terms) AS term FROM docs),
sources AS MATERIALIZED (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, count(doc_id)::HUGEINT AS n
    FROM (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10)
    JOIN sources USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
),
shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p,
        1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 2)
            // (sum(n) OVER (PARTITION BY lang) + 2 * count(*) OVER (PARTITION BY lang, source)) AS q
    FROM counts
),
distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE source != item
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""

INFILLED_DOCUMENTS = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        [('0x' || substr(sha256('7:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        coalesce(array_to_string(lines[1:a], ''), '') AS head,
        coalesce(array_to_string(lines[a + 1:b], ''), '') AS middle,
        coalesce(array_to_string(lines[b + 1:n], ''), '') AS tail,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') THEN 'plain' WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END
            AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
        ELSE whole
    END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
