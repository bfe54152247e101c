"""Reference implementations of selected corpus jobs in DuckDB SQL."""

from riskstream.llm.jobs import URL_RULES

URL_VERDICTS_SQL = f"""
    WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
    located AS (
        SELECT row_number() OVER () AS row_no, page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, url.host, url.path, rules.host || rules.path AS rule,
           coalesce(verdict, 'allow') AS verdict
    FROM located AS url
    LEFT JOIN rules
        ON ends_with('.' || url.host, '.' || rules.host) AND starts_with(url.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1"""

# The columns of ``quality_verdicts`` that describe the original, unfiltered text.
TEXT_STATISTICS_SQL = r"""
    WITH split AS (
        SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
               regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(body, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), windows AS (
        SELECT row_no, unnest(range(1, len(words) - 6)) AS start,
               unnest([array_to_string(words[i:i + 7], ' ')
                       FOR i IN range(1, len(words) - 6)]) AS run
        FROM split
    ), covered AS (
        SELECT row_no, unnest(range(start, start + 8)) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1)
    )
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM split
    LEFT JOIN (SELECT row_no, count(DISTINCT place) AS n_covered FROM covered GROUP BY row_no)
        USING (row_no)"""

# ``benchmark_overlap`` without ``hit_spans``, computed from all windows instead of fingerprints.
BENCHMARK_OVERLAP_SQL = r"""
    WITH texts AS (
        SELECT row_number() OVER () AS row_no, is_item, id,
               regexp_extract_all(
                   translate(coalesce(text, ''),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
              UNION ALL SELECT true, item_id, text FROM benchmark)
    ), widths AS (
        SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
    ), windows AS (
        SELECT row_no, is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
               unnest([array_to_string(words[i:i + width - 1], ' ')
                       FOR i IN range(1, len(words) - width + 2)]) AS run
        FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
    ), hits AS (
        SELECT doc.row_no, item.id::VARCHAR AS item,
               unnest(range(doc.start, doc.start + doc.width)) AS place
        FROM windows AS doc JOIN windows AS item USING (run)
        WHERE item.is_item AND NOT doc.is_item
    )
    SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
           count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM texts LEFT JOIN hits USING (row_no)
    WHERE NOT is_item GROUP BY row_no, id"""
