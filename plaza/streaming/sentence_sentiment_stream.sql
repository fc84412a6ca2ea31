-- Sentences of every decodable topic record with polarity and label.
WITH decoded AS (
    SELECT "partition", "offset", decode(value) AS text
    FROM topic_messages
    WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL
),
cut AS (
    SELECT "partition", "offset",
           string_split_regex(regexp_replace(text, '([.!?])([ \t])', '\1' || chr(10) || '\2', 'g'), '\r\n|\n|\r') AS pieces
    FROM decoded
),
trimmed AS (
    SELECT "partition", "offset", list_filter(list_transform(pieces, lambda p: trim(p, ' ' || chr(9))), lambda p: p <> '') AS parts
    FROM cut
),
sentence_rows AS (
    SELECT "partition", "offset", unnest(parts) AS sentence,
           CAST(unnest(generate_series(0, len(parts) - 1)) AS BIGINT) AS sentence_index
    FROM trimmed
),
scored_toks AS (
    SELECT "partition", "offset", sentence_index, regexp_extract_all(replace(lower(sentence), 'n''t', ' not'), '[\p{L}\p{N}_]+') AS t
    FROM sentence_rows
),
scored_flat AS (
    SELECT "partition", "offset", sentence_index, t, unnest(t) AS tok, unnest(generate_series(1, len(t))) AS i
    FROM scored_toks
),
scored_sums AS (
    SELECT "partition", "offset", sentence_index,
           sum(CASE WHEN i > 1 AND t[i - 1] IN ('not', 'no', 'never') THEN -weight ELSE weight END) AS s,
           count(*) AS n
    FROM scored_flat JOIN lexicon ON tok = word
    GROUP BY "partition", "offset", sentence_index
),
scored AS (
    SELECT x.*, CASE WHEN m.n IS NULL THEN 0.0::DOUBLE
                     ELSE CAST(m.s AS DOUBLE) / (100.0::DOUBLE * m.n) END AS polarity
    FROM sentence_rows x LEFT JOIN scored_sums m USING ("partition", "offset", sentence_index)
)
SELECT "partition", "offset", sentence_index, sentence, polarity,
       CASE WHEN polarity > 0 THEN 'Positive' WHEN polarity < 0 THEN 'Negative' ELSE 'Neutral' END AS label
FROM scored
