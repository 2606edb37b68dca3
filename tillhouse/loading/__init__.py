"""Individual load steps. Each is a standalone job, and ``tillhouse.plans`` chains them."""
