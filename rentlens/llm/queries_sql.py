"""Independent DuckDB reference implementations of some text queries, used to verify them in tests."""

_WORDS_EXPR = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_EXPR} AS words, least(len(words), 10) AS size FROM benchmark),
    windows AS (
        SELECT DISTINCT item_id, size, array_to_string(words[place:place + size - 1], ' ') AS phrase
        FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items WHERE size > 0)
    ),
    phrases AS (
        SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS place,
            unnest([array_to_string(words[i:i + size - 1], ' ')
                FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
            string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM (
            SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
            FROM phrases JOIN windows USING (size, phrase)
        )
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
        coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
        hits.n_hit IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""

BASE_QUALITY_RULES = r"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN string_split(body, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ),
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
            unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS run
        FROM split
    ),
    repeats AS (
        SELECT doc_id, count(DISTINCT word) AS repeated
        FROM (
            SELECT doc_id, unnest(range(place, place + 5)) AS word
            FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
        )
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)
"""

LISTED_URL_VERDICTS = """
    WITH listed(domain, prefix, verdict) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
            ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
    ),
    parts AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, domain || prefix AS rule, verdict
    FROM parts LEFT JOIN listed
        ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

TOP_COLLOCATIONS = r"""
    WITH pieces AS (
        SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM (
            SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[.,;:!?\x0A-\x0D]')) AS piece
            FROM documents
        )
    ),
    totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
    counts AS (
        SELECT lang, words[place:place + size - 1] AS part, count(*) AS f
        FROM (
            SELECT *, unnest(range(1, len(words) - size + 2)) AS place
            FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces)
        )
        GROUP BY ALL HAVING f >= 30
    ),
    cuts AS (SELECT lang, part AS words, f AS a, unnest(range(1, len(part))) AS k FROM counts),
    scored AS (
        SELECT cuts.lang, words, a, head.f AS l, tail.f AS r,
            (2000000::HUGEINT * a // (l + r))::BIGINT AS score
        FROM cuts
        JOIN counts head ON head.lang = cuts.lang AND head.part = words[:k]
        JOIN counts tail ON tail.lang = cuts.lang AND tail.part = words[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY cuts.lang, words ORDER BY score, k) = 1
    ),
    held AS (
        SELECT lang, f, part,
            unnest([part[1:2], part[2:3], part[3:4], part[1:3], part[2:4]]) AS words
        FROM counts
    )
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM (SELECT *, array_to_string(words, ' ') AS phrase FROM scored) own JOIN totals USING (lang)
    WHERE NOT EXISTS (
        FROM held
        WHERE held.lang = own.lang AND held.words = own.words AND len(part) > len(own.words)
            AND 100 * f >= 80 * a
    )
    QUALIFY rank <= 2000
"""
