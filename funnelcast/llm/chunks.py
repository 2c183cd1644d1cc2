"""Tokenising by cached chunks: each distinct run of characters is encoded once per worker."""

from __future__ import annotations

import os
from collections.abc import Callable


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default in the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkCache(dict):
    """Maps a chunk of text to its encoding and asks ``encode_all`` for the missing ones.

    It is emptied when it holds more than ``limit`` chunks, which bounds a
    worker's memory and changes no result.
    """

    def __init__(self, encode_all: Callable[[list[str]], list], limit: int = 200_000):
        super().__init__()
        self.encode_all, self.limit = encode_all, limit

    def fill(self, chunks: list[str]) -> None:
        missing = [x for x in set(chunks) if x not in self]
        if missing:
            if len(self) + len(missing) > self.limit:
                self.clear()
                missing = list(set(chunks))
            self.update(zip(missing, self.encode_all(missing)))
