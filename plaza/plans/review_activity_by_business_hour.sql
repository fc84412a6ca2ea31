SELECT r.business_id, date_trunc('hour', t.reviewed_at) AS window_start, count(DISTINCT r.review_id) AS reviews
FROM reviews r
JOIN (SELECT review_id, min(reviewed_at) AS reviewed_at FROM review_times
      WHERE reviewed_at IS NOT NULL GROUP BY review_id) t USING (review_id)
GROUP BY ALL
