-- Deliveries and posts behind the newest creation time seen strictly before them, per delay.
WITH created AS (SELECT post_id, min(created_at) AS created_at FROM posts GROUP BY post_id),
deliveries AS (SELECT post_id, arrived_at, created_at FROM post_arrivals JOIN created USING (post_id)),
lags AS (
    SELECT post_id, greatest(coalesce(
        epoch_us(max(created_at) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
        - epoch_us(created_at), 0), 0) AS lag
    FROM deliveries
),
delays AS (SELECT unnest([0, 1, 10, 60, 360, 1440, 2880])::BIGINT AS delay_minutes),
per_post AS (
    SELECT delay_minutes, post_id, count(*) AS n, count(*) FILTER (WHERE lag > delay_minutes * 60000000) AS late
    FROM delays, lags GROUP BY ALL
)
SELECT delay_minutes, coalesce(sum(n), 0)::BIGINT AS deliveries, coalesce(sum(late), 0)::BIGINT AS late_deliveries,
       count(*) FILTER (WHERE late = n) AS lost_posts
FROM per_post GROUP BY delay_minutes
