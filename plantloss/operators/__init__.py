"""DataFrame transformations for pricing, scoring, reporting and auditing."""
