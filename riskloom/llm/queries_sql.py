"""Brute-force DuckDB reference queries for the results of ``queries`` that can be expressed in SQL."""

from riskloom.llm.license_templates import TEMPLATES

_WORDS_SQL = r"regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+')"

# Compute the fraction of each passage's five-word shingles in each document. ``passages`` must have a unique ``key``.
_CONTAINMENT_CTES = f"""
    passage_words AS (SELECT key, {_WORDS_SQL} AS words, least(len(words), 5) AS n FROM passages WHERE len({_WORDS_SQL}) > 0),
    passage_shingles AS (
        SELECT key, shingle, count(*) OVER (PARTITION BY key) AS size FROM (
            SELECT DISTINCT key,
                unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS shingle
            FROM passage_words
        )
    ),
    document_shingles AS (
        SELECT doc_id,
            unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS shingle
        FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents), (SELECT DISTINCT n FROM passage_words)
    ),
    contained AS (
        SELECT doc_id, key, count(DISTINCT shingle) / size AS containment
        FROM document_shingles JOIN passage_shingles USING (shingle)
        GROUP BY doc_id, key, size HAVING containment >= 0.8
    )"""

LEAKED_ITEMS_SQL = f"""
    WITH passages AS (SELECT row(item_id, text) AS key, item_id, text FROM benchmark GROUP BY ALL), {_CONTAINMENT_CTES}
    SELECT doc_id, item_id, max(containment) AS containment FROM contained JOIN passages USING (key) GROUP BY ALL
"""

MATCHED_LICENSES_SQL = f"""
    WITH passages AS (
        SELECT text AS key, * FROM (VALUES {", ".join(map(str, TEMPLATES))}) AS templates(family, license, text)
    ), {_CONTAINMENT_CTES}
    SELECT DISTINCT doc_id, family, license, containment FROM contained JOIN passages USING (key)
    QUALIFY containment = max(containment) OVER (PARTITION BY doc_id, family)
"""

PAGE_RECORDS_SQL = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    hashed AS (
        SELECT page_id, payload, CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits,
            nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
        FROM payloads
    )
    SELECT page_id, strlen(payload) AS payload_bytes,
        array_to_string(
            ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[CAST('0b' || bits[i:i + 4] AS INT) + 1] FOR i IN range(1, 160, 5)], ''
        ) AS payload_digest,
        CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM hashed
"""

DOCUMENT_SIZES_SQL = r"""
    SELECT doc_id, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size,
        CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
    FROM documents
"""
