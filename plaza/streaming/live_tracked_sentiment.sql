-- Sentences of every delivery of a tracked English post with polarity and label.
WITH published AS (
    SELECT row_number() OVER () AS record, text
    FROM posts
    WHERE lang = 'en' AND text IS NOT NULL
      AND list_has_any(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'), (SELECT list(DISTINCT lower(term)) FROM tracked_terms))
),
cut AS (
    SELECT record,
           string_split_regex(regexp_replace(text, '([.!?])([ \t])', '\1' || chr(10) || '\2', 'g'), '\r\n|\n|\r') AS pieces
    FROM published
),
trimmed AS (
    SELECT record, list_filter(list_transform(pieces, lambda p: trim(p, ' ' || chr(9))), lambda p: p <> '') AS parts
    FROM cut
),
sentence_rows AS (
    SELECT record, unnest(parts) AS sentence,
           CAST(unnest(generate_series(0, len(parts) - 1)) AS BIGINT) AS sentence_index
    FROM trimmed
),
scored_toks AS (
    SELECT record, sentence_index, regexp_extract_all(replace(lower(sentence), 'n''t', ' not'), '[\p{L}\p{N}_]+') AS t
    FROM sentence_rows
),
scored_flat AS (
    SELECT record, sentence_index, t, unnest(t) AS tok, unnest(generate_series(1, len(t))) AS i
    FROM scored_toks
),
scored_sums AS (
    SELECT record, sentence_index,
           sum(CASE WHEN i > 1 AND t[i - 1] IN ('not', 'no', 'never') THEN -weight ELSE weight END) AS s,
           count(*) AS n
    FROM scored_flat JOIN lexicon ON tok = word
    GROUP BY record, sentence_index
),
scored AS (
    SELECT x.*, CASE WHEN m.n IS NULL THEN 0.0::DOUBLE
                     ELSE CAST(m.s AS DOUBLE) / (100.0::DOUBLE * m.n) END AS polarity
    FROM sentence_rows x LEFT JOIN scored_sums m USING (record, sentence_index)
)
SELECT sentence, polarity,
       CASE WHEN polarity > 0 THEN 'Positive' WHEN polarity < 0 THEN 'Negative' ELSE 'Neutral' END AS label
FROM scored
