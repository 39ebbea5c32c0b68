SELECT * EXCLUDE (received_at, is_valid) FROM {{raw_history_messages}} WHERE is_valid
