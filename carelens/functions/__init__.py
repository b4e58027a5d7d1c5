"""Column-level helpers: ages, durations, bands, keyword rules and distribution tails."""
