"""Point-in-time features, name reconciliation and outcome forecasts for football, on Spark."""

__version__ = "0.1.0"
