"""Landing tables, curated tables, quarantine and merges."""
