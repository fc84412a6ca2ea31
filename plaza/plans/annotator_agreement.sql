-- Labels and contradicted labels per annotator.
WITH kinds AS (SELECT post_id, count(DISTINCT label) AS kinds FROM post_labels GROUP BY post_id)
SELECT annotator_id, count(*) AS labels, count(*) FILTER (WHERE kinds > 1) AS contested
FROM post_labels JOIN kinds USING (post_id)
GROUP BY annotator_id
