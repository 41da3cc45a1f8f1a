"""Registry of all queries by name, used by the CLI."""

import inspect

from prodrome.queries import (
    cohort,
    exports,
    features,
    jobs,
    models,
    sampling,
    scoring,
    screening,
    streams,
)

QUERIES = {
    name: function
    for module in (
        exports,
        cohort,
        features,
        sampling,
        scoring,
        screening,
        models,
        streams,
        jobs,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
