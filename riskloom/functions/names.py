"""Feature-name cleaning.

Model libraries and file formats accept only plain identifiers, while category
values (and so one-hot and share feature names) carry spaces, slashes, colons
and non-ASCII letters. Cleaning deletes every character outside A-Z, a-z, 0-9
and underscore. Spark resolves names without regard to case, so names that
become equal ignoring case get a numeric suffix; the first name in column order
keeps the plain form, which makes the mapping deterministic.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

_DISALLOWED = re.compile(r"[^A-Za-z0-9_]")


def clean_name(name: str) -> str:
    """The name with every character outside A-Z, a-z, 0-9 and underscore deleted."""
    return _DISALLOWED.sub("", name)


def clean_names(names: Sequence[str]) -> list[str]:
    """Clean names and make them distinct ignoring case, keeping the input order."""
    taken: set[str] = set()
    out: list[str] = []
    for name in names:
        base = clean_name(name) or "feature"
        candidate, k = base, 1
        while candidate.lower() in taken:
            k += 1
            candidate = f"{base}_{k}"
        taken.add(candidate.lower())
        out.append(candidate)
    return out


def name_map(names: Sequence[str]) -> dict[str, str]:
    """Original name to cleaned, distinct name."""
    return dict(zip(names, clean_names(names)))
