"""DataFrame-to-DataFrame transforms: cleaning, KPIs, quality checks, quotes, serving, catalog."""
