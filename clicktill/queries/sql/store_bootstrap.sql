SELECT name, kind, 0::BIGINT AS rows_at_first_start, rows_after_restart
FROM (VALUES ('chat_customers', 'table', (SELECT count(*) FROM chat_customers)),
             ('chat_threads', 'table', (SELECT count(*) FROM chat_threads)),
             ('chat_messages', 'table', (SELECT count(*) FROM chat_messages)),
             ('ad_referrals', 'table', (SELECT count(*) FROM ad_referrals)),
             ('pos_orders', 'table', (SELECT count(*) FROM pos_orders)),
             ('ad_spend', 'table', (SELECT count(*) FROM ad_spend)),
             ('last_touch', 'view', (SELECT count(*) FROM {{last_touch}})),
             ('daily_coverage', 'view', (SELECT count(*) FROM {{daily_coverage}})),
             ('lifetime_attribution', 'view', (SELECT count(*) FROM {{lifetime_attribution}}))
     ) counts(name, kind, rows_after_restart)
