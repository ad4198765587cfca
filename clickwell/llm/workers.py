"""Models in Python workers.

Spark reuses its Python workers, so a model that one operator leaves in a worker still takes memory
while the next operator runs there. All operators keep their models here, where there is room for one.
"""

from __future__ import annotations

from collections.abc import Callable

_held: list = [None, None]


def only_model(build: Callable, *args):
    """``build(*args)``, remembered until this process asks for another model."""
    if _held[0] != (build, args):
        _held[:] = None, None  # freed before the next one is built
        _held[:] = (build, args), build(*args)
    return _held[1]
