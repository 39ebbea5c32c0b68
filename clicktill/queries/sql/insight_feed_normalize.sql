SELECT * EXCLUDE (actions) FROM {{insight_records}}
