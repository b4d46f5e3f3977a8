"""Find the plan function that computes a named query."""

from __future__ import annotations

from streetlens.plans import archives, energy, history, loads, lookups, producer, retention, sequence, streams, topics, traffic, weather

PLAN_MODULES = [traffic, topics, weather, energy, loads, lookups, producer, sequence, archives, history, retention, streams]


def plan_function(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
