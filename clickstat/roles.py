"""Column roles that identify a table's label, features and row key."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ColumnRoles:
    """Column names of a labelled table, grouped by role to keep operators schema-agnostic.

    Numeric columns may have any integer or floating-point type; categorical columns hold strings.
    """

    label: str
    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    key: str | None = None

    def __post_init__(self) -> None:
        duplicates = sorted(
            {name for name in self.columns if self.columns.count(name) > 1}
        )
        if duplicates:
            raise ValueError(
                f"Columns with more than one role: {', '.join(duplicates)}"
            )

    @property
    def features(self) -> tuple[str, ...]:
        """The numeric columns followed by the categorical columns."""
        return (*self.numeric, *self.categorical)

    @property
    def label_and_numeric(self) -> tuple[str, ...]:
        """The label column followed by the numeric columns."""
        return (self.label, *self.numeric)

    @property
    def columns(self) -> tuple[str, ...]:
        """The label column followed by the features, matching the field order of a log line."""
        return (self.label, *self.features)

    def only_numeric(self) -> ColumnRoles:
        """Return a copy without the categorical features."""
        return replace(self, categorical=())

    def only_categorical(self) -> ColumnRoles:
        """Return a copy without the numeric features."""
        return replace(self, numeric=())


# The 40-column click log: a 0/1 label, 13 integer features and 26 anonymised categorical features.
CLICK_LOG = ColumnRoles(
    label="label",
    numeric=tuple(f"i{index}" for index in range(13)),
    categorical=tuple(f"c{index}" for index in range(26)),
    key="impression_id",
)

# A pre-encoded table with -1/+1 labels: two count features and two one-hot columns for one category.
SIGNED_EXAMPLES = ColumnRoles(
    label="label", numeric=("i0", "i1", "c0", "c1"), key="example_id"
)
