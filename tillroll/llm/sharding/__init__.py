"""Store a corpus in shards, and change the shard count or sizes with minimal data movement."""
