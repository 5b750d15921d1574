"""KPIs, rankings and paginated queries over the gold tables of either feed family."""
