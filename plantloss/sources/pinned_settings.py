"""Pin a store to the settings it was built with, to prevent configuration drift."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from plantloss.sources import files

_SETTINGS_FILE = "_settings.json"


class SettingsConflict(ValueError):
    """A store was to be updated under other settings than it was built with."""


def pin_settings(spark: SparkSession, store_path: str, **sections: object) -> None:
    """Persist these settings sections on a store's first write, and reject conflicting values on later writes.

    Incremental updates recompute only the affected rows. Changing rates or weights would leave the table inconsistent,
    with no record of which settings produced each row.
    """
    flat_settings = {
        f"{section}.{name}": value
        for section, config in sections.items()
        for name, value in vars(config).items()
    }
    content = json.dumps(flat_settings, default=_fields, indent=2)
    path = files.join(store_path, _SETTINGS_FILE)
    if not files.exists(spark, path):
        files.write_bytes_atomically(spark, path, content.encode())
        return
    pinned = json.loads(files.read_bytes(spark, path))
    conflicts = {
        name: value
        for name, value in json.loads(content).items()
        if pinned.get(name, value) != value
    }
    if conflicts:
        differences = "; ".join(
            f"{name} = {pinned[name]}, not {value}" for name, value in conflicts.items()
        )
        raise SettingsConflict(
            f"{store_path} was built with {differences}; keep to that, or build it in another folder"
        )


def _fields(value: object) -> dict:
    return dict(value) if isinstance(value, Mapping) else vars(value)
