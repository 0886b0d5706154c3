"""The place where clean data is published."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from recordflow.sources.files import copy_file, open_file, get_file_size, write_file


@dataclass(frozen=True)
class ObjectStore:
    """Objects under a bucket or folder, with each object's tags as JSON under ``_tags/<key>``.

    Its methods run inside tasks. Override ``put`` to use a store's own tagging instead.
    """

    root: str

    def path_of(self, key: str) -> str:
        """Where the object with this key lies. Keys hold senders' file names, so none may lead out of the store."""
        if ".." in key.split("/"):
            raise PermissionError(f"The object key '{key}' leads out of the store")
        return f"{self.root}/{key}"

    def put(self, path: str, key: str, tags: Mapping[str, str]) -> None:
        """Upload the file at ``path``. The object appears last and whole, so an ``OSError`` leaves none behind."""
        if tags:
            write_file(self.path_of(f"_tags/{key}"), json.dumps(tags).encode())
        copy_file(path, self.path_of(key))

    def tags_of(self, key: str) -> dict[str, str]:
        """An object's tags, if it has any."""
        path = self.path_of(f"_tags/{key}")
        if get_file_size(path) is None:
            return {}
        with open_file(path) as tags:
            return json.loads(tags.read())
