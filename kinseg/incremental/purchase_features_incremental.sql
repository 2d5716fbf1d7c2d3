-- uses: dated_orders
SELECT prnts_cstmr_id,
    date_diff('month', max(order_day), DATE '2024-08-12') + (day(max(order_day)) <= 12)::INT
        AS recent_purchase_in_months,
    count(*) AS total_purchase_count,
    sum(ntprc_amt)::DOUBLE AS total_purchase_amount,
    count(*) FILTER (order_day >= DATE '2023-08-12') AS purchase_freque_last_6_months,
    sum(if(order_day >= DATE '2023-08-12', ntprc_amt, 0))::DOUBLE AS purchase_cost_last_6_months,
    max(series_count) AS total_series_count
FROM dated_orders
WHERE order_day >= DATE '2022-08-12' AND load_dt < TIMESTAMP '2024-08-13'
GROUP BY prnts_cstmr_id
