"""Business reports. Each takes raw events and deduplicates them where duplicates would affect the result."""
