"""Names for the columns that a caller wants to keep beside an operator's results."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def free_names(keep: Iterable[str], taken: Collection[str]) -> dict[str, str]:
    """The name under which each kept column is returned.

    It is the column's own, unless the operator uses that name itself (``taken``, in lower case): then
    ``input_`` stands before it. A column asked for twice is kept once.
    """
    keep = list(dict.fromkeys(keep))
    own = {c.lower() for c in keep}
    names = {}
    for column in keep:
        name = column
        while name.lower() in taken or (name != column and name.lower() in own):
            name = f"input_{name}"
        names[column] = name
    return names


def kept_columns(names: dict[str, str]) -> list[Column]:
    """The kept columns under their new names."""
    return [F.col(f"`{c}`").alias(name) for c, name in names.items()]
