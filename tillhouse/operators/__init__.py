"""General-purpose DataFrame operators that Spark lacks, designed to stay distributed under key skew."""
