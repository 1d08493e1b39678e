"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

import string


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_TEXT = _ascii_lower("coalesce(text, '')")
_WORDS = rf"regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+')"
_TERMS = rf"regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

# CRC-32 of the document id, computed bit by bit.
_ID_CHECKSUM = """
    xor(4294967295, list_reduce(
        list_prepend(4294967295, flatten(list_transform(
            string_split(doc_id::VARCHAR, ''), lambda digit: [ascii(digit), 0, 0, 0, 0, 0, 0, 0]))),
        lambda crc, byte: xor(xor(crc, byte) >> 1, 3988292384 * (xor(crc, byte) & 1))))"""

UNIGRAM_SCORES = f"""
    WITH texts AS (
        SELECT doc_id, {_ID_CHECKSUM} % 7 = 2 AS held_out, list_append({_WORDS}, '') AS tokens
        FROM documents
    ),
    tokens AS (SELECT doc_id, held_out, unnest(tokens) AS token FROM texts),
    counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
    SELECT
        doc_id,
        held_out,
        count(*) AS n_tokens,
        count(seen) AS n_known,
        (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
        sum(log10(coalesce(seen, 0) + 1))
            - count(*) * (SELECT log10(coalesce(sum(seen + 1), 0) + 1) FROM counts) AS base_score
    FROM tokens LEFT JOIN counts USING (token)
    GROUP BY doc_id, held_out"""

BENCHMARK_CONTAMINATION = f"""
    WITH items AS (SELECT item_id::VARCHAR AS item, {_TERMS} AS words FROM benchmark),
    windows AS (
        SELECT item, unnest(list_transform(
            range(1, greatest(len(words) - 8, 2)), lambda start: words[start:start + 9])) AS phrase
        FROM items WHERE len(words) > 0
    ),
    texts AS (SELECT doc_id, {_TERMS} AS words FROM documents),
    places AS (
        SELECT doc_id, unnest(range(len(words))) AS place, unnest(list_transform(
            range(1, len(words) + 1), lambda start: words[start:start + 9])) AS ahead
        FROM texts
    ),
    hits AS (
        SELECT doc_id, item, unnest(range(place, place + len(phrase))) AS word
        FROM places JOIN windows ON ahead[1] = phrase[1] AND ahead[1:len(phrase)] = phrase
    )
    SELECT
        doc_id,
        n_words,
        count(DISTINCT word) AS n_hit,
        count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        count(word) > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""

CONVERSATION_DIGESTS = """
    WITH turns AS (
        SELECT conv_id, turn, coalesce(role, '') AS who, coalesce(text, '') AS said
        FROM conversations
    ),
    joined AS (
        SELECT
            conv_id,
            count(*) AS n_turns,
            string_agg(who || chr(10) || said || chr(10), '' ORDER BY turn, who, said) AS whole,
            string_agg(if(who = 'assistant', said, ''), '' ORDER BY turn, who, said) AS trained
        FROM turns GROUP BY conv_id
    )
    SELECT
        conv_id,
        n_turns,
        sha256(whole) AS turns_sha256,
        length(trained) AS loss_chars,
        sha256(trained) AS loss_sha256
    FROM joined"""

URL_RULE_VERDICTS = f"""
    WITH rules(verdict, domain, prefix) AS (VALUES
        ('block', 'net', '/'),
        ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
    ),
    addresses AS (
        SELECT
            page_id,
            {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, domain || prefix AS rule, verdict
    FROM addresses LEFT JOIN rules
        ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1"""

_LINE_KEY = _ascii_lower(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

SHARED_LINES = f"""
    WITH texts AS (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
    ),
    lines AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS number FROM texts),
    keyed AS (SELECT *, {_LINE_KEY} AS key FROM lines),
    shared AS (
        SELECT key, max(doc_id) AS keeper FROM keyed
        WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
    ),
    judged AS (
        SELECT *, coalesce(doc_id < keeper, false) AS goes FROM keyed LEFT JOIN shared USING (key)
    )
    SELECT
        doc_id,
        count(*) AS n_lines,
        count(*) FILTER (goes) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), ''))
            AS kept_sha256
    FROM judged GROUP BY doc_id"""

BENCHMARK_NEIGHBOURS = f"""
    WITH words AS (SELECT doc_id, unnest({_TERMS}) AS term FROM documents),
    counts AS (SELECT doc_id, term, count(*) AS repeats FROM words GROUP BY ALL),
    corpus AS (SELECT count(DISTINCT doc_id) AS size, count(*) AS length FROM words),
    norms AS (
        SELECT doc_id, 8 * (10 + 90 * count(*) * size // length) AS norm
        FROM words, corpus GROUP BY doc_id, size, length
    ),
    weights AS (
        SELECT term, floor(1000 * ln((2 * size + 2) / (2 * count(*) + 1)))::BIGINT AS weight
        FROM counts, corpus GROUP BY term, size
    ),
    asked AS (SELECT DISTINCT item_id, unnest({_TERMS}) AS term FROM benchmark),
    scores AS (
        SELECT
            item_id,
            doc_id,
            sum(weight * (1000000000 * repeats // (1000 * repeats + norm)))::BIGINT AS score
        FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
        GROUP BY ALL
    )
    SELECT
        item_id,
        (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
        doc_id,
        score
    FROM scores WHERE score > 0 QUALIFY rank <= 10"""
