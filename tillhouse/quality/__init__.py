"""Data quality jobs that apply the schema's rules to whole tables: checks, the audit and pre-publish gates."""
