-- Majority human label against lexicon polarity.
WITH label_counts AS (
    SELECT post_id, label, count(*) AS n FROM post_labels GROUP BY post_id, label
),
majority AS (
    SELECT post_id, label FROM (
        SELECT *, max(n) OVER (PARTITION BY post_id) AS top FROM label_counts) x
    WHERE n = top
    QUALIFY count(*) OVER (PARTITION BY post_id) = 1
),
unique_posts AS (
    SELECT DISTINCT post_id, created_at, author_id, lang, text FROM posts
),
texted AS (SELECT * FROM unique_posts WHERE text IS NOT NULL),
scored_toks AS (
    SELECT post_id, regexp_extract_all(replace(lower(text), 'n''t', ' not'), '[\p{L}\p{N}_]+') AS t
    FROM texted
),
scored_flat AS (
    SELECT post_id, t, unnest(t) AS tok, unnest(generate_series(1, len(t))) AS i
    FROM scored_toks
),
scored_sums AS (
    SELECT post_id,
           sum(CASE WHEN i > 1 AND t[i - 1] IN ('not', 'no', 'never') THEN -weight ELSE weight END) AS s,
           count(*) AS n
    FROM scored_flat JOIN lexicon ON tok = word
    GROUP BY post_id
),
scored AS (
    SELECT x.*, CASE WHEN m.n IS NULL THEN 0.0::DOUBLE
                     ELSE CAST(m.s AS DOUBLE) / (100.0::DOUBLE * m.n) END AS polarity
    FROM texted x LEFT JOIN scored_sums m USING (post_id)
)
SELECT m.label,
       CASE WHEN s.polarity > 0 THEN 'positive' WHEN s.polarity < 0 THEN 'negative' ELSE 'neutral' END AS predicted,
       count(DISTINCT m.post_id) AS posts
FROM majority m JOIN scored s USING (post_id)
GROUP BY 1, 2
