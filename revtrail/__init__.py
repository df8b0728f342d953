"""Field-level audit trails on Spark: who changed what, from which value to which, and when."""

__version__ = "0.1.0"
