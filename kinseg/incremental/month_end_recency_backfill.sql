-- uses: dated_orders
SELECT snapshot_day, prnts_cstmr_id,
    date_diff('month', max(order_day), snapshot_day)
        + (day(max(order_day)) <= day(snapshot_day) OR max(order_day) = last_day(max(order_day)))::INT
        AS recent_purchase_in_months,
    count(*) AS total_purchase_count, sum(ntprc_amt)::DOUBLE AS total_purchase_amount
FROM (
    SELECT last_day(make_date(2024, m, 1)) AS snapshot_day, last_day(make_date(2022, m, 1)) AS first_day
    FROM range(2, 8) AS months (m)
)
JOIN dated_orders ON order_day BETWEEN first_day AND snapshot_day
WHERE prnts_cstmr_id IS NOT NULL
GROUP BY snapshot_day, prnts_cstmr_id
