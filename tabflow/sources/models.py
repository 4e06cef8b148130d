"""Saving and loading fitted pipelines in Spark's own format.

``save_model`` replaces whatever the path held. ``load_latest`` resolves the
registry's latest source for a name and falls back to a known path when there
is no version or the registered one cannot be loaded.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tabflow.operators.registry import latest_source

log = logging.getLogger(__name__)


def save_model(model: PipelineModel, path: str) -> str:
    """Write ``model`` to ``path``, replacing an earlier model there."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def raw_rows_path(model_path: str) -> str:
    """Where the variant of a saved model lies that prepares raw rows itself."""
    return f"{model_path}_with_preparation"


@dataclass(frozen=True)
class LoadedModel:
    model: PipelineModel
    path: str
    from_registry: bool


def load_latest(versions: DataFrame, name: str, fallback: str | Callable[[], str]) -> LoadedModel:
    """The model at the latest registered source of ``name``, else the one at ``fallback``.

    ``fallback`` is a path, or a function that makes a model and returns its path; it
    is only called when no registered model loads.
    """
    source = latest_source(versions, name)
    if source is not None:
        try:
            return LoadedModel(load_model(source), source, True)
        except Exception as exc:  # an unreadable registered model falls back to the local copy
            log.warning("could not load %s version source %s (%s); using the fallback", name, source, exc)
    else:
        log.warning("no registered version of %s; using the fallback", name)
    path = fallback if isinstance(fallback, str) else fallback()
    return LoadedModel(load_model(path), path, False)
