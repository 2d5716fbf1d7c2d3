-- Follows every chain from every customer, which only small households allow.
WITH RECURSIVE links AS (
    SELECT prnts_cstmr_id AS one, chldn_cstmr_id AS other FROM family_contracts
    UNION
    SELECT chldn_cstmr_id, prnts_cstmr_id FROM family_contracts
), reachable AS (
    SELECT DISTINCT one AS customer_id, one AS relative FROM links WHERE one IS NOT NULL
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = relative WHERE other IS NOT NULL
)
SELECT customer_id, min(relative) AS household_id, count(*) AS household_size,
    count(*) FILTER (relative IN (SELECT prnts_cstmr_id FROM family_contracts)) AS payers
FROM reachable
GROUP BY customer_id
