-- uses: dated_orders
SELECT cohort_month, date_diff('month', cohort_month, order_day)::INT AS month_offset,
    count(DISTINCT prnts_cstmr_id) AS buyers,
    buyers / first_value(buyers) OVER (PARTITION BY cohort_month ORDER BY month_offset) AS retention
FROM (
    SELECT *, date_trunc('month', min(order_day) OVER (PARTITION BY prnts_cstmr_id))::DATE AS cohort_month
    FROM dated_orders
    WHERE prnts_cstmr_id IS NOT NULL AND order_day <= DATE '2024-08-12'
)
GROUP BY cohort_month, month_offset
