-- uses: dated_orders
SELECT orders.prnts_cstmr_id, order_day, ntprc_amt, stnd_mt, remain_point
FROM (SELECT *, row_number() OVER () AS order_no FROM dated_orders) AS orders
LEFT JOIN point_balances AS balances
    ON balances.prnts_cstmr_id = orders.prnts_cstmr_id
    AND stnd_mt SIMILAR TO '[0-9]{4}(0[1-9]|1[0-2])' AND stnd_mt >= '0001' AND stnd_mt < prf_ymd[:6]
WHERE orders.prnts_cstmr_id IS NOT NULL AND order_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY stnd_mt DESC, remain_point DESC NULLS LAST) = 1
