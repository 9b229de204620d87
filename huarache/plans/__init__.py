"""Query plans: reports, lookups, summaries, integrity checks, changes and census jobs."""
