"""Locate the vocabulary files of public tokenizers. The files are read once, on the driver."""

import os
from pathlib import Path


def resolve_vocabulary_path(name: str) -> Path:
    """Return an absolute path unchanged, or resolve a relative one against the `TOKENIZER_DIR` environment variable."""
    return (
        Path(name)
        if Path(name).is_absolute()
        else Path(os.environ["TOKENIZER_DIR"], name)
    )
