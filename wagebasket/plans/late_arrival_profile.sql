-- Arrival delays after the collection week per year.

WITH d AS (SELECT DISTINCT obs_id, date_from, recorded_at FROM food_prices), x AS (
  SELECT CAST(year(timezone('UTC', date_from)) AS INTEGER) AS year,
         greatest(CAST(floor((epoch_us(recorded_at) - epoch_us(date_from) - 7 * 86400000000) / 86400000000) AS BIGINT), 0) AS delay
  FROM d
), r AS (
  SELECT year, delay, row_number() OVER (PARTITION BY year ORDER BY delay) AS rn, count(*) OVER (PARTITION BY year) AS n FROM x
)
SELECT year, count(*) AS n_rows, count(*) FILTER (WHERE delay > 30) AS n_late_30,
       count(*) FILTER (WHERE delay > 365) AS n_late_365, max(delay) AS max_delay_days,
       max(CASE WHEN rn = (n + 1) // 2 THEN delay END) AS median_delay_days
FROM r GROUP BY year
