-- uses: dated_orders, purchase_features
SELECT prnts_cstmr_id,
    (5 * (rank() OVER (ORDER BY recent_purchase_in_months DESC) - 1) // count(*) OVER () + 1)::INT AS r_score,
    (5 * (rank() OVER (ORDER BY total_purchase_count) - 1) // count(*) OVER () + 1)::INT AS f_score,
    (5 * (rank() OVER (ORDER BY exact_amount) - 1) // count(*) OVER () + 1)::INT AS m_score
FROM purchase_features
JOIN (
    SELECT prnts_cstmr_id, sum(ntprc_amt) AS exact_amount
    FROM dated_orders
    WHERE order_day >= DATE '2022-08-12'
    GROUP BY ALL
) USING (prnts_cstmr_id)
WHERE exact_amount IS NOT NULL
