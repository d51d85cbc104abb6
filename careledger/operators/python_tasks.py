"""Making the library's Python task functions available to Python workers.

Grouped-map and stateful pandas functions run in Python worker processes,
which may not have this package installed. Their modules are registered to
be serialized by value, so the functions travel with the job.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle

_shipped: set[str] = set()


def ship(module: ModuleType) -> None:
    """Serializes ``module``'s functions by value when Spark pickles them."""
    if module.__name__ not in _shipped:
        cloudpickle.register_pickle_by_value(module)
        _shipped.add(module.__name__)
