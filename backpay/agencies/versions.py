"""Fingerprint recipes to detect whether they have changed since their output was written."""

import dataclasses
import inspect
from collections.abc import Mapping
from types import CodeType, FunctionType

import backpay
from backpay.agencies.recipe import Recipe
from backpay.sources.storage import compute_fingerprint


def recipe_version(recipe: Recipe) -> str:
    """Hash a recipe's settings, its functions, and the constants and functions they reference.

    The hash is stable across processes and unaffected by changes to other recipes in the same module.
    """
    return compute_fingerprint(backpay.__version__, _fingerprint(recipe, set()))


def _fingerprint(value: object, seen: set[CodeType]) -> object:
    if dataclasses.is_dataclass(value) and not isinstance(value, type):
        return _fingerprint(vars(value), seen)
    if isinstance(value, Mapping):
        return _fingerprint(list(value.items()), seen)
    if isinstance(value, (set, frozenset)):
        return sorted(map(repr, value))
    if isinstance(value, (list, tuple)):
        return [_fingerprint(item, seen) for item in value]
    if isinstance(value, CodeType):
        return value.co_code, value.co_names, _fingerprint(value.co_consts, seen)
    if isinstance(value, FunctionType):
        return _fingerprint_function(value, seen)
    return (
        value if isinstance(value, (str, bytes, int, float)) else type(value).__name__
    )


def _fingerprint_function(function: FunctionType, seen: set[CodeType]) -> object:
    if function.__code__ in seen or function.__module__.startswith("pyspark"):
        return function.__name__
    seen.add(function.__code__)
    referenced_globals = [
        function.__globals__.get(name) for name in _referenced_names(function.__code__)
    ]
    closure_vars = (
        inspect.getclosurevars(function).nonlocals if function.__closure__ else None
    )
    return _fingerprint(
        [function.__code__, function.__defaults__, closure_vars, referenced_globals],
        seen,
    )


def _referenced_names(code: CodeType) -> list[str]:
    nested_code = (
        constant for constant in code.co_consts if isinstance(constant, CodeType)
    )
    return [
        *code.co_names,
        *(name for nested in nested_code for name in _referenced_names(nested)),
    ]
