"""Reports over the marts: standard analyses, dashboard datasets, case-load and accountant reports."""
