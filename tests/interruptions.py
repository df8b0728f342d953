"""Support for simulating a job crash between writing a load and committing it."""

import pytest
from pyspark.sql import DataFrame


class SimulatedCrash(Exception):
    """Raised by tests to simulate a job crash."""
