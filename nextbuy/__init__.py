"""Customer purchase propensity on Spark: features, look-alike cohorts, models and reports."""

__version__ = "0.1.0"
