-- Each customer's phone after the live feeds, the history feed and the phone backfill.
WITH chat_customers AS (
    WITH chat_customers AS {{live_feeds_ingest}} FROM {{history_customers_merge}}
), chat_messages AS {{refreshed_messages}}
FROM {{phone_backfill}}
