"""Multi-step jobs that publish an entire warehouse in a single commit."""
