"""Path resolution for tokenizer vocabulary files."""

import os
from pathlib import Path


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return a file's path in ``folder`` (default: ``TOKENIZER_DIR``). Executors never read it."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder) / name
