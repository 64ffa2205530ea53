"""Column expressions: strict JSON, UTC time buckets, rounding and ratios, landing keys."""
