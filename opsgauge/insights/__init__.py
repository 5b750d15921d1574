"""Cross-feed and historical analyses that explain the dashboard metrics."""
