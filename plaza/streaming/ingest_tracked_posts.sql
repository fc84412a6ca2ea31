-- Published records: English posts mentioning a tracked term, copies included.
SELECT encode(text) AS value
FROM posts
WHERE lang = 'en' AND text IS NOT NULL
  AND list_has_any(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'), (SELECT list(DISTINCT lower(term)) FROM tracked_terms))
