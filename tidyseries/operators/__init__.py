"""DataFrame operators: reshaping, rollups, reports, splits, features and evaluation."""
