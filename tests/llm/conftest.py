from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    """Folder with the tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    """Documents ``(doc_id, text)`` with nulls, blanks, repeated rows, repeated
    ids and one long text, made up for the tests."""
    base = " ".join(f"word{i} stands{i % 7} here{i % 11}" for i in range(120))
    edited = base.replace("word60", "changed")
    return [
        (1, base), (2, edited), (3, base), (3, base), (4, None), (5, ""), (6, ""), (7, "!!! ???"), (8, "two words"),
        (9, "Two  words"), (9, "another text under the same id"), (None, "a text without an id"),
        (10, " ".join(f"long{i * i % 9973}" for i in range(60_000))), (11, "éà ñandú Ω 日本語   x"),
    ]
