"""Dense towers evaluated as Catalyst array expressions.

A tower is a list of ``(W, b)`` layers with ``W`` given row by row; each
layer computes ``act(W x + b)``.  The weights are small and supplied by the
caller, so they are written into the expression as literals and the
forward pass stays inside whole-stage code generation, with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelbandit.functions.random import python_uniform
from reelbandit.functions.vectors import dot

Layer = tuple[list[list[float]], list[float]]


def seeded_layer(n_in: int, n_out: int, seed: int, name: str, scale: float = 1.0) -> Layer:
    """A reproducible layer: weights ``scale * (u - 0.5) * 2 / sqrt(n_in)``, bias 0."""
    w = [[scale * (python_uniform(seed, name, o, i) - 0.5) * 2.0 / max(n_in, 1) ** 0.5 for i in range(n_in)]
         for o in range(n_out)]
    return w, [0.0] * n_out


def _activate(c: Column, act: str) -> Column:
    if act == "relu":
        return F.greatest(c, F.lit(0.0))
    if act == "tanh":
        return F.tanh(c)
    if act == "linear":
        return c
    raise ValueError(f"unknown activation {act}")


def dense(x: Column, layer: Layer, act: str) -> Column:
    """One layer; ``x`` is bound to a variable, so that it is computed once and not for each of the outputs."""
    w, b = layer
    outputs = F.transform(F.array(x), lambda v: F.array(*[
        _activate(dot(v, F.array(*[F.lit(float(weight)) for weight in row])) + F.lit(float(bias)), act) for row, bias in zip(w, b)]))
    return F.get(outputs, F.lit(0))


def tower(x: Column, layers: list[Layer], act: str = "relu", last_act: str | None = None) -> Column:
    out = x
    for i, layer in enumerate(layers):
        a = (last_act or act) if i == len(layers) - 1 else act
        out = dense(out, layer, a)
    return out
