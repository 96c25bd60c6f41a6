"""KPIs and trends over the review history."""
