"""Prevent name collisions between an operator's temporary columns and its input columns."""

from __future__ import annotations

import inspect
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

type Operator = Callable[..., DataFrame]


def working_columns(*names: str) -> Callable[[Operator], Operator]:
    """Declare the lowercase names of temporary columns that an operator adds and then drops.

    Input columns with conflicting names are renamed for the call and restored unchanged afterwards.
    """

    def decorator(operator: Operator) -> Operator:
        @wraps(operator)
        def wrapper(*args, **kwargs) -> DataFrame:
            bound = inspect.signature(operator).bind(*args, **kwargs)
            df, *other_args = bound.args
            aliases = {
                name: uuid.uuid4().hex for name in df.columns if name.lower() in names
            }
            if not aliases:
                return operator(*args, **kwargs)
            result_df = operator(
                df.withColumnsRenamed(aliases), *other_args, **bound.kwargs
            )
            return result_df.withColumnsRenamed(
                {alias: name for name, alias in aliases.items()}
            )

        return wrapper

    return decorator
