"""An LRU model cache that lasts for the lifetime of a Python worker.

Spark reuses its Python workers, but unpickles each task's functions again, along with this package's globals. To
persist across tasks, the cache is therefore stored on a module registered in the worker's ``sys.modules``.
"""

import sys
import types
from collections.abc import Callable, Hashable
from typing import TypeVar

Model = TypeVar("Model")

MODELS_PER_WORKER = 4

_CACHE_HOLDER_NAME = "lakewright_worker_models"


def get_or_load_model(
    name: Hashable, revision: Hashable, load_model: Callable[[], Model]
) -> Model:
    """Return this worker's cached model, loading it if the requested revision is not cached.

    To limit peak memory, eviction happens before loading: the model's previous revision is dropped, as is the least
    recently used model if the cache would exceed ``MODELS_PER_WORKER``. A failed load is retried by the next task.
    """
    cache = vars(
        sys.modules.setdefault(_CACHE_HOLDER_NAME, types.ModuleType(_CACHE_HOLDER_NAME))
    ).setdefault("models", {})
    revisions = cache.pop(name, {})
    if revision not in revisions:
        revisions.clear()
        while len(cache) >= MODELS_PER_WORKER:
            del cache[next(iter(cache))]
        revisions[revision] = load_model()
    cache[name] = revisions
    return revisions[revision]
