"""Serialization support for running this package's helpers on executors without it installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
