-- uses: dated_orders, parent_segmentation
SELECT cluster, date_trunc('month', order_day)::DATE AS order_month, count(*) AS n_orders,
    count(DISTINCT prnts_cstmr_id) AS buyers, sum(coalesce(ntprc_amt, 0)) AS revenue,
    sum(revenue) OVER (PARTITION BY cluster ORDER BY order_month) AS running_revenue
FROM dated_orders
LEFT JOIN parent_segmentation USING (prnts_cstmr_id)
WHERE order_day >= DATE '2022-08-12'
GROUP BY cluster, order_month
