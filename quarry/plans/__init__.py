"""The warehouse: silver and gold builds, checks, reports, jobs and merges."""
