-- uses: run_dates, dated_orders
SELECT run_date, prnts_cstmr_id,
    date_diff('month', max(order_day), run_date) + (day(max(order_day)) <= day(run_date))::INT
        AS recent_purchase_in_months,
    count(*) AS total_purchase_count,
    sum(ntprc_amt)::DOUBLE AS total_purchase_amount,
    count(*) FILTER (is_recent) AS purchase_freque_last_6_months,
    sum(if(is_recent, ntprc_amt, 0))::DOUBLE AS purchase_cost_last_6_months,
    max(series_count) AS total_series_count
FROM (
    SELECT *, order_day >= run_date - INTERVAL 12 MONTH AS is_recent
    FROM run_dates
    JOIN dated_orders ON order_day BETWEEN run_date - INTERVAL 24 MONTH AND coalesce(last_day, order_day)
)
GROUP BY run_date, prnts_cstmr_id
