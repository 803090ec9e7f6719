"""DataFrame operators: change feeds and upserts, deterministic dedupe, skew-safe joins and
ordered neighbours, interval histories, and global ranks."""
