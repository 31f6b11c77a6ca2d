"""DuckDB reference SQL for the corpus query columns that can be reproduced exactly."""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_TEXT = _ASCII_LOWER.format("coalesce(text, '')")

URL_RULES_APPLIED = f"""
    WITH rules(host, path) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
    located AS (
        SELECT page_id, {_ASCII_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT *, (SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
               WHERE ends_with('.' || l.host, '.' || r.host) AND starts_with(l.path, r.path)) AS rule
    FROM located l
"""

SECRET_COUNTS = r"""
    SELECT doc_id,
           len([v FOR v IN regexp_extract_all(
               t, '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1
           ) IF length(v) >= 8]) AS n_assign,
           len([v FOR v IN regexp_extract_all(t, 'AKIA[A-Z0-9]+') IF length(v) >= 16]) AS n_access,
           len([v FOR v IN regexp_extract_all(t, '[0-9a-f]+') IF length(v) >= 32]) AS n_hex
    FROM (SELECT doc_id, coalesce(text, '') AS t FROM documents)
"""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
    FROM scored QUALIFY rank <= 5
"""

NEAR_DUPLICATE_LINKS = r"""
    WITH words AS (SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS w FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) s
        FROM words WHERE len(w) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id FROM sized a JOIN sized b ON a.s = b.s AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*)))
    SELECT doc_id, count(links.doc_id) AS n_links FROM documents LEFT JOIN links USING (doc_id) GROUP BY doc_id
"""

LICENSE_PHRASE_POSITIONS = rf"""
    WITH phrases(phrase, label) AS (
        VALUES (['under', 'the', 'mit', 'license'], 'mit'), (['apache', 'license', 'version', '2'], 'apache-2'),
               (['cc', 'by', 'nc'], 'cc-by-nc')),
    words AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents),
    places AS (
        SELECT doc_id, label, unnest([i FOR i IN range(len(w)) IF w[i + 1:i + len(phrase)] = phrase]) AS word
        FROM words JOIN phrases ON list_has_all(w, phrase))
    SELECT doc_id, len(w) AS n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM words LEFT JOIN places USING (doc_id) GROUP BY doc_id, len(w)
"""
