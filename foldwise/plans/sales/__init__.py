"""Daily sales: walk-forward folds, point-in-time features, forecasts and backtests."""
