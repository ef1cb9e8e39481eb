"""End-to-end plans: the fact and mart builds, metrics, rankings and reports."""
