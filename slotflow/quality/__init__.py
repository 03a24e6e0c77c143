"""The club's data tests, audits and freshness thresholds, and the reports built from them."""
