"""Mapping of source file columns to the library's canonical column names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from nextbuy.config import CUSTOMER_KEY


@dataclass(frozen=True)
class ColumnMap:
    """Mapping from canonical column names to source columns.

    ``given`` identifies source columns by case-insensitive name or zero-based index. Names in
    ``in_order`` are assigned to the first remaining columns, skipping the customer key.
    """

    given: Mapping[str, str | int] = field(default_factory=dict)
    in_order: Sequence[str] = ()

    @property
    def uses_positions(self) -> bool:
        return bool(self.in_order) or any(
            isinstance(source, int) for source in self.given.values()
        )

    def names_for(self, header: Sequence[str]) -> list[str]:
        """Return the header with canonical names applied, leaving unmapped columns unchanged."""
        index_by_source = {
            source: i for i, name in enumerate(header) for source in (i, name.lower())
        }
        renames = {}
        for name, source in self.given.items():
            index = index_by_source.get(
                source.lower() if isinstance(source, str) else source
            )
            if index is None or index in renames:
                raise ValueError(
                    f"no column {source!r} for {name} among {', '.join(header)}"
                )
            renames[index] = name

        pending_names = [name for name in self.in_order if name not in self.given]
        free_indices = [
            i
            for i, name in enumerate(header)
            if i not in renames and name.lower() != CUSTOMER_KEY
        ]
        if len(free_indices) < len(pending_names):
            raise ValueError(
                f"too few columns for {', '.join(pending_names)} among {', '.join(header)}"
            )
        renames |= dict(zip(free_indices, pending_names))
        for name in renames.values():
            if index_by_source.get(name.lower()) not in (None, *renames):
                raise ValueError(
                    f"two of the columns {', '.join(header)} would be {name}"
                )
        return [renames.get(i, name) for i, name in enumerate(header)]


IDENTITY_COLUMN_MAP = ColumnMap()
