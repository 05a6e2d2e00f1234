"""contrail: tabular preparation, modelling, synthesis and scoring on Spark."""

__version__ = "0.1.0"
