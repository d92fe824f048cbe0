-- Per month of measurement: samples, those arriving 20 or more days late, and the worst delay in days.
WITH d AS (
  SELECT strftime(measured_at, '%Y-%m') AS month,
         (epoch_us(received_at) - epoch_us(measured_at)) / 86400000000.0 AS delay
  FROM wine_samples
)
SELECT month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE delay >= 20) AS BIGINT) AS late_rows,
       count(*) FILTER (WHERE delay >= 20) / count(*) AS late_share,
       max(delay) AS max_delay_days
FROM d GROUP BY month
