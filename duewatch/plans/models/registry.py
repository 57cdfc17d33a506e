"""Model registry for scorers. Each version is a JSON file in a store, and a store property tracks the current one."""

from __future__ import annotations

import json
from dataclasses import asdict

from duewatch.functions.scoring import LinearRule
from duewatch.plans.models.logistic import Input, LogisticModel, Term
from duewatch.sources.folders import Folder
from duewatch.sources.store import Store


def save_scorer(store: Store, name: str, scorer: LinearRule | LogisticModel) -> None:
    """Save a scorer with its version and feature list, and register it as the current version of `name`."""
    document = {
        "kind": type(scorer).__name__,
        "version": scorer.version,
        "features": scorer.features,
        "fields": asdict(scorer),
    }
    text = json.dumps(document, indent=2)
    folder = _get_models_folder(store)
    if (
        not folder.publish_text(f"{scorer.version}.json", text)
        and folder.read_text(f"{scorer.version}.json") != text
    ):
        raise ValueError(f"Another scorer is already saved as version {scorer.version}")
    with store.transaction() as tx:
        tx.properties[f"model.{name}"] = scorer.version


def has_scorer(store: Store, name: str) -> bool:
    return f"model.{name}" in store.snapshot().properties


def load_scorer(store: Store, name: str) -> LinearRule | LogisticModel:
    """Load the current scorer registered under `name`, or treat `name` as a version if none is registered."""
    version = store.snapshot().properties.get(f"model.{name}", name)
    document = json.loads(_get_models_folder(store).read_text(f"{version}.json"))
    fields = document["fields"]
    if document["kind"] == LinearRule.__name__:
        return LinearRule(**fields)
    terms = tuple(
        Term(Input(**term["input"]), term["mean"], term["weight"])
        for term in fields["terms"]
    )
    return LogisticModel(fields["name"], fields["intercept"], terms)


def _get_models_folder(store: Store) -> Folder:
    return Folder(store.spark, f"{store.path}/_models")
