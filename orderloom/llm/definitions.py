"""Brute-force DuckDB SQL reference implementations of the corpus queries, used as expected results in tests."""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable one JOIN usable other ON one.vec_id <> other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector) THEN list_cosine_similarity(one.vector, other.vector) >= 0.9 END
), reachable AS (
    SELECT vec_id, vec_id AS member FROM embeddings
    UNION SELECT reachable.vec_id, partner FROM reachable JOIN links ON links.vec_id = member
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(member) AS component_id, min(member) = vec_id AS kept
FROM reachable GROUP BY vec_id
"""

_NEAREST_ENTRIES_SQL = """
    SELECT vec_id, label, part, piece,
        min((list_sum([(x - entry[i]) * (x - entry[i]) for x, i in piece]), number)) AS best
    FROM pieces JOIN {codebooks} USING (part) GROUP BY ALL
"""
_MEAN_ENTRIES_SQL = """
    SELECT part, number, coalesce(mean, entry) AS entry FROM {codebooks} LEFT JOIN (
        SELECT part, number, list(component ORDER BY place) AS mean FROM (
            SELECT part, best[2] AS number, place, floor(sum(piece[place]) / count(*))::BIGINT AS component
            FROM (SELECT *, generate_subscripts(piece, 1) AS place FROM ({nearest})) GROUP BY ALL
        ) GROUP BY ALL
    ) USING (part, number)
""".replace("{nearest}", _NEAREST_ENTRIES_SQL)

VECTOR_CODES_SQL = f"""
WITH kept AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT for x in embedding] AS vector, len(embedding) // 16 AS width,
        row_number() OVER (ORDER BY vec_id) - 1 AS position
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), pieces AS MATERIALIZED (
    SELECT vec_id, label, position, part, vector[part * width + 1 : (part + 1) * width] AS piece
    FROM (SELECT *, unnest(range(16)) AS part FROM kept)
), seeds AS (
    SELECT part, position AS number, piece AS entry FROM pieces WHERE position < 64
), once AS MATERIALIZED ({_MEAN_ENTRIES_SQL.format(codebooks="seeds")}
), twice AS MATERIALIZED ({_MEAN_ENTRIES_SQL.format(codebooks="once")}
), codes AS (
    SELECT vec_id, label, string_agg(printf('%02x', best[2]), '' ORDER BY part) AS code, sum(best[1])::BIGINT AS error
    FROM ({_NEAREST_ENTRIES_SQL.format(codebooks="twice")}) GROUP BY ALL
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(array_to_string(entry, ','), ',' ORDER BY part, number)) FROM twice) AS codebooks_sha256
FROM codes
"""

INFILL_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
        len(units) AS n, [('0x' || substr(sha256('1:' || doc_id), 8 * k + 1, 8))::BIGINT for k in range(4)] AS h
    FROM documents
), cut AS (
    SELECT doc_id, whole, n, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts,
        coalesce(array_to_string(units[:cuts[1]], ''), '') AS head,
        coalesce(array_to_string(units[cuts[1] + 1 : cuts[2]], ''), '') AS middle,
        coalesce(array_to_string(units[cuts[2] + 1:], ''), '') AS tail,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""

# The digests are computed from the input, not from the formatted text.
TRANSCRIPT_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS speaker, coalesce(text, '') AS said,
        row_number() OVER (ORDER BY turn NULLS LAST, role NULLS FIRST, text NULLS FIRST) AS place,
        list_transform([speaker, said], lambda part: regexp_replace(
            regexp_replace(part, '<(\\*(/?s|\|(role|text|endoftext)\|)>)', '<\\\1', 'g'),
            '\[(\\*/?INST\])', '[\\\1', 'g'
        )) AS escaped
    FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns, string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY place) AS whole,
        coalesce(string_agg(said, '' ORDER BY place) FILTER (speaker = 'assistant'), '') AS loss,
        '<s>' || string_agg('<|role|>' || escaped[1] || '<|text|>' || escaped[2] || '</s>', '' ORDER BY place)
            AS formatted
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
    length(formatted) AS formatted_chars, formatted
FROM joined
"""
