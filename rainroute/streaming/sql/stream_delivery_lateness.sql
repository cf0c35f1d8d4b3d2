SELECT received_date, op_carrier, count(*) AS deliveries, count(*) - count(lag_days) AS undated,
    count(*) FILTER (lag_days > 7) AS overdue, max(lag_days)::INT AS max_lag_days
FROM (
    SELECT DISTINCT delivery_id, op_carrier, received_at::DATE AS received_date, received_date - fl_date AS lag_days
    FROM flight_deliveries
)
GROUP BY ALL
