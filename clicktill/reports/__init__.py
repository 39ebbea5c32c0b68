"""Business reports: functions that transform tables or parsed feeds into a result DataFrame."""
