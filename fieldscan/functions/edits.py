"""Small spelling differences as SQL expressions."""

from __future__ import annotations


def deletions(text: str, count: int) -> str:
    """Array of ``text`` and all it can become by leaving out up to ``count`` characters.

    Two texts within ``count`` edits of each other share an entry.
    """
    found = f"array({text})"
    for _ in range(count):
        shorter = "transform(if(s = '', array(), sequence(1, char_length(s))), i -> concat(left(s, i - 1), substring(s, i + 1)))"
        found = f"array_distinct(flatten(transform({found}, s -> array_append({shorter}, s))))"
    return found
