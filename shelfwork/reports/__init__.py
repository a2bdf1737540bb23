"""Reports over the catalog: the dashboard, its views and catalog-wide analyses."""
