"""Brute-force DuckDB SQL reference implementations of selected queries. Ids must be unique."""

_ASCII_LOWERCASE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(translate(text, {_ASCII_LOWERCASE_ARGS}), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest([
    array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 3, 1) + 1)
  ]) AS shingle
  FROM split WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
  FROM shingles a JOIN shingles b USING (shingle)
  WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id
), links AS (
  SELECT one, other
  FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reached(doc_id, found) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, other FROM reached JOIN links ON one = found
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(found) AS component_id,
       doc_id = min(found) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

TOP_K_INNER_PRODUCTS_SQL = """
WITH vectors AS (
  SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
  FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
  WHERE q.vec_id % 20 = 0
), ranked AS (
  SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS place,
         vec_id, score
  FROM scored
)
SELECT query_id, place::INTEGER AS rank, vec_id, score FROM ranked WHERE place <= 20
"""

_WORDS_SQL = rf"""regexp_extract_all(
  translate(coalesce(text, ''), {_ASCII_LOWERCASE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_HITS_SQL = f"""
WITH docs AS (
  SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
  SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark
), windows AS (
  SELECT item_id, least(len(words), 10) AS n, unnest([
    array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)
  ]) AS phrase
  FROM items WHERE len(words) > 0
), phrases AS (
  SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS place, unnest([
    array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)
  ]) AS phrase
  FROM docs JOIN (SELECT DISTINCT n FROM windows) ON n <= len(words)
), hits AS (
  SELECT doc_id, item_id, unnest(range(place, place + n)) AS word
  FROM phrases JOIN windows USING (phrase)
), found AS (
  SELECT doc_id, list(DISTINCT word) AS hit, list_sort(list_distinct(list(item_id))) AS ids
  FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(len(hit), 0) AS n_hit,
       coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       hit IS NOT NULL AS contaminated,
       coalesce(len([w FOR w IN hit IF NOT list_contains(hit, w - 1)]), 0) AS n_spans
FROM docs LEFT JOIN found USING (doc_id)
"""

URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
         ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parsed AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWERCASE_ARGS}) AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""
