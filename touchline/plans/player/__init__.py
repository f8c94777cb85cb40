"""Player analytics: event totals, gender and position, careers and leaderboards."""
