"""The library stands alone: it names no data folder of its own and does not
depend on the check tooling next to it."""

from __future__ import annotations

import pathlib

import feedwork

PACKAGE = pathlib.Path(feedwork.__file__).parent


def library_sources():
    return sorted(PACKAGE.rglob("*.py"))


def test_no_fixed_data_folders():
    for path in library_sources():
        text = path.read_text()
        assert "testdata" not in text and "/root/" not in text, path
