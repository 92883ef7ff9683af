"""Pure-Python reference implementations of the cleaning rules, used to verify the Spark versions."""

import csv
import json
from itertools import dropwhile, takewhile
from string import ascii_letters


class JsonNumber(str):
    """A JSON number that preserves its source text and never compares equal to a plain string."""

    def __eq__(self, other):
        return isinstance(other, JsonNumber) and str(self) == str(other)

    def __ne__(self, other):
        return not self == other

    def __hash__(self):
        return hash(str(self))

    def __repr__(self):
        return str(self)


def standardize_id(text: str | None) -> str | None:
    if text is None:
        return None
    trimmed = "".join(dropwhile(lambda c: c not in ascii_letters, text))
    letters = "".join(takewhile(lambda c: c in ascii_letters, trimmed))
    digits = "".join(
        takewhile(str.isdecimal, dropwhile(lambda c: not c.isdecimal(), trimmed))
    )
    if digits:
        return letters.lower() + digits
    return "".join(c for c in text.lower() if not c.isspace() and c not in ":_-")


def match_key(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def record(line: str) -> dict | None:
    """Parse a line, returning None unless it is exactly one standards-compliant JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    decoder = json.JSONDecoder(
        parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=reject_constant
    )
    try:
        value = decoder.decode(line.strip())
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def sort_records(records) -> list[dict]:
    """Sort records so that two lists can be compared regardless of line and key order."""
    return sorted(records, key=lambda value: repr(sorted(value.items())))


def components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
