"""DataFrame operators for merges, change feeds, history and reports."""
