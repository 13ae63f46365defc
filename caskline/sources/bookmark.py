"""Job progress state, persisted between runs."""

import json
from typing import Any

from pyspark.sql import SparkSession

from caskline.sources.folder import Folder

_BOOKMARK_GLOB = "*.json"


class Bookmark:
    """Key-value state stored as versioned JSON files. The latest version holds the current state."""

    def __init__(self, spark: SparkSession, path: str, pinned: bool = False):
        self._folder = Folder(spark, path, pinned)

    def load(self) -> dict[str, Any]:
        """Return the latest saved state, or an empty dict if there is none."""
        file_names = self._names()
        return json.loads(self._folder.read_text(file_names[-1])) if file_names else {}

    def save(self, **values: Any) -> None:
        """Save ``values`` as a new version, replacing the current state."""
        file_names = self._names()
        version = int(file_names[-1].removesuffix(".json")) + 1 if file_names else 1
        self._folder.write_text(f"{version:010d}.json", json.dumps(values))
        self._folder.note(_BOOKMARK_GLOB, f"{version:010d}.json")

    def clear(self) -> None:
        """Reset the state unless it is already empty."""
        if self.load():
            self.save()

    def superseded(self) -> list[str]:
        """Return the URIs of older versions, which are no longer read."""
        return [f"{self._folder.uri}/{file_name}" for file_name in self._names()[:-1]]

    def _names(self) -> list[str]:
        return self._folder.glob(_BOOKMARK_GLOB)
