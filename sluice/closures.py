"""Making Python UDFs self-contained.

Executors may not have this package installed.  A module registered here
is serialised by value together with the UDFs that use it, so executors
need nothing but NumPy, pandas and PyArrow.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle

_registered: set[str] = set()


def ship_by_value(module: ModuleType) -> None:
    """Serialise functions and classes of ``module`` by value in UDF closures."""
    if module.__name__ not in _registered:
        cloudpickle.register_pickle_by_value(module)
        _registered.add(module.__name__)
