"""Site-model jobs: documents -> flat tables, statistics and reports."""
