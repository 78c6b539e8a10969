"""Find a job function by name across the job modules."""

from __future__ import annotations

import importlib
import inspect

MODULES = ["analysis", "matching", "records", "profile", "quality", "weather", "summaries",
           "loading", "demand"]


def job(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"cabcast.jobs.{m}")
        fn = getattr(mod, name, None)
        if fn is not None and inspect.isfunction(fn) and fn.__module__ == mod.__name__:
            return fn
    raise KeyError(name)
