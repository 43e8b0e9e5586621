"""Marketing measurement on Spark: from raw advertising and retail feeds to sales lift."""

__version__ = "0.2.0"
