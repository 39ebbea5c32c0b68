-- Who wrote in the one-row table `period`, and whether for the first time.
SELECT psid, min(day) >= (SELECT since FROM period) AS is_new
FROM {{inbound_days}}
GROUP BY psid
HAVING bool_or(day BETWEEN (SELECT since FROM period) AND (SELECT until FROM period))
