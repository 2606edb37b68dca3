"""Row-level changes: updates by key, update logs, order line merges and deletes."""
