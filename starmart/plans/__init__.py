"""The warehouse's plans: silver and gold builds, checks, reports, merges and loads."""
