"""DuckDB reference implementations of the corpus queries expressible in SQL. They favor simplicity and do not scale."""

from oresift.llm.license_templates import TEMPLATES

_LOWERED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_STRIPPED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
_ALPHANUMERIC_RUN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
# Bitwise CRC-32 with the reflected polynomial 0xEDB88320.
_CRC32 = """xor(4294967295, list_reduce(
    [('0x' || substr(hex(encode({0})), i // 8 * 2 + 1, 2))::BIGINT >> i % 8 FOR i IN range(8 * strlen({0}))],
    lambda crc, bits: xor(crc >> 1, 3988292384 * (xor(crc, bits) & 1)), 4294967295
))"""
_TEMPLATE_ROWS = ", ".join(f"($${name}$$, $${text}$$)" for name, text in TEMPLATES)

LINE_DEDUP = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (SELECT *, {_LOWERED.format(_STRIPPED_LINE)} AS key FROM lines),
judged AS (SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

LICENSE_NOTICES = rf"""
WITH templates (license, text) AS (VALUES {_TEMPLATE_ROWS}),
split AS (
    SELECT text, regexp_extract_all(lower(text), '[\pL\pN]+') AS words
    FROM (SELECT text FROM templates UNION SELECT text FROM documents)
),
placed AS (
    SELECT text, unnest(range(len(words) - 2)) AS place,
        unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2]) FOR i IN range(1, len(words) - 1)]) AS shingle
    FROM split
),
wanted AS (
    SELECT *, count(*) OVER (PARTITION BY license, template) AS n_shingles
    FROM (SELECT DISTINCT license, text AS template, shingle FROM templates JOIN placed USING (text))
),
hits AS (
    SELECT doc_id, wanted.*, place,
        place - lag(place) OVER (PARTITION BY doc_id, template ORDER BY place) - 1 > greatest(3, n_shingles // 5)
            AS opens
    FROM documents JOIN placed USING (text) JOIN wanted USING (shingle)
),
matches AS (
    SELECT doc_id, license, count(DISTINCT shingle) / n_shingles AS containment, n_shingles, min(place) AS first_word,
        3 * count(DISTINCT shingle) - 2 * n_shingles AS fit, list(place) AS places
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY doc_id, template ORDER BY place) AS span FROM hits)
    GROUP BY doc_id, license, template, n_shingles, span HAVING containment >= 0.8
)
SELECT one.* EXCLUDE (fit, places)
FROM matches one ANTI JOIN matches rival
    ON rival.doc_id = one.doc_id AND rival.license != one.license AND rival.fit > one.fit AND (
        list_has_all(rival.places, one.places)
        OR 2 * len(list_intersect(rival.places, one.places)) > len(one.places) AND rival.containment > one.containment
    )
QUALIFY row_number() OVER (PARTITION BY doc_id, license ORDER BY fit DESC, containment DESC, first_word) = 1"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED.format("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3])
        FOR i IN range(1, greatest(len(words) - 2, 2))
    ]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
),
reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other, origin FROM reached JOIN links ON one = doc_id
)
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

IMPORTANCE_SAMPLE = rf"""
WITH features AS (
    SELECT doc_id, in_corpus, unnest(regexp_extract_all({_LOWERED.format("text")}, {_ALPHANUMERIC_RUN})) AS word
    FROM (SELECT doc_id, text, true AS in_corpus FROM documents UNION ALL SELECT NULL, text, false FROM benchmark)
),
hashed AS (SELECT word, {_CRC32.format("word")} % 10000 AS bucket FROM (SELECT DISTINCT word FROM features)),
counts AS (
    SELECT bucket, count(*) FILTER (in_corpus) AS s, count(*) FILTER (NOT in_corpus) AS t
    FROM features JOIN hashed USING (word) GROUP BY bucket
),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1)::DOUBLE * (sum(s) OVER () + 10000) / ((s + 1)::DOUBLE * (sum(t) OVER () + 10000))
    ))::BIGINT AS gain
    FROM counts
),
weights AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight
    FROM documents LEFT JOIN (features JOIN hashed USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
),
scores AS (
    SELECT *, n_features >= 20 AS eligible, weight + floor(-1000 * ln(-ln(
        (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT::DOUBLE + 0.5) / 4294967296
    )))::BIGINT AS score
    FROM weights
),
ranks AS (SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place FROM scores)
SELECT doc_id, n_features, weight, score,
    CASE WHEN eligible AND place <= 10 * count(*) FILTER (eligible) OVER () // 100 THEN place END AS rank
FROM ranks"""

# The columns of ``quality_verdicts`` that do not depend on a covariance estimate.
TEXT_STATISTICS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS spelled
    FROM split
),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array({_LOWERED.format("text")}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces)
    )
    GROUP BY ALL
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS (SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 30),
covered AS (
    SELECT lang, words
    FROM (
        SELECT lang, a AS longer, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
        FROM (SELECT *, unnest(range(2, len(words))) AS size FROM candidates)
    ) JOIN candidates USING (lang, words)
    WHERE 100 * longer >= 80 * a
),
weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, one.f AS l, other.f AS r,
        (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates ANTI JOIN covered USING (lang, words)) c
    JOIN counts one ON one.lang = c.lang AND one.words = c.words[1 : k]
    JOIN counts other ON other.lang = c.lang AND other.words = c.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang) QUALIFY rank <= 2000"""
