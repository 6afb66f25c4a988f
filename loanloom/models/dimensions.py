"""Declarative definitions of the seven dimensions, with shared logic for full and incremental loads."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from loanloom.functions.keys import surrogate_key
from loanloom.functions.loans import status_category
from loanloom.functions.sql import all_not_null, stack, text
from loanloom.models.staging import filter_active
from loanloom.operators import scd2
from loanloom.schemas import CUSTOMER_ATTRIBUTES
from loanloom.scratch import materialize


@dataclass(frozen=True)
class Dimension:
    """Definition of an SCD Type 2 dimension built from staged rows.

    Attributes:
        subject: base name for the table ``dim_<subject>`` and its surrogate key ``<subject>_sk``.
        natural_key: the staged columns that are hashed into the surrogate key and used as the join key for facts.
        attributes: additional staged columns. Each distinct combination is a row, so a key can have multiple rows.
        derived: computed columns, as SQL expressions over the natural key.
        renamed: mapping from staged column names to dimension column names.
        keeps_null_key: whether to include rows with a null in the natural key.
    """

    subject: str
    natural_key: tuple[str, ...]
    description: str
    attributes: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)
    keeps_null_key: bool = False
    column_descriptions: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> str:
        return f"dim_{self.subject}"

    @property
    def key(self) -> str:
        return f"{self.subject}_sk"

    @property
    def tracked(self) -> tuple[str, ...]:
        """The columns that can change for a given surrogate key.

        This includes composite key columns, because their hashes can collide: 'A-', 'B' hashes the same as 'A', '-B'.
        """
        composite_key_columns = self.natural_key if len(self.natural_key) > 1 else ()
        return tuple(map(self.name_of, (*composite_key_columns, *self.attributes)))

    @property
    def hashed_key(self) -> str:
        """The SQL expression that computes the surrogate key from staged columns."""
        return surrogate_key(*self.natural_key)

    @property
    def admits(self) -> str:
        """The SQL predicate that checks whether a staged row's natural key is valid for this dimension."""
        return "true" if self.keeps_null_key else all_not_null(self.natural_key)

    def name_of(self, staged_column: str) -> str:
        return self.renamed.get(staged_column, staged_column)

    def members(self, staged: DataFrame) -> DataFrame:
        """Return the active staged rows with a valid natural key."""
        return filter_active(staged).filter(self.admits)

    def keyed(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Add the surrogate key and project to the dimension's schema, followed by ``extra_columns``."""
        return df.selectExpr(
            f"{self.hashed_key} AS {self.key}",
            *(
                f"{column} AS {self.name_of(column)}"
                for column in (*self.natural_key, *self.attributes)
            ),
            *(f"{expression} AS {name}" for name, expression in self.derived.items()),
            *extra_columns,
        )

    def rows(self, staged: DataFrame, load_time: datetime) -> DataFrame:
        """Build the dimension for a full load: one current row per distinct combination of key and attributes."""
        combinations = (
            self.members(staged)
            .selectExpr(*self.natural_key, *self.attributes)
            .distinct()
        )
        return scd2.open_versions(self.keyed(combinations), load_time)

    def changes(
        self, target: DataFrame, staged: DataFrame, load_time: datetime
    ) -> scd2.ChangeSet:
        """Return the new, closed and reopened rows for an incremental load; see ``scd2.build_change_set``."""
        # Label dimensions have low cardinality, so deduplicate them up front. Borrowers have high cardinality, so it
        # is cheaper to detect the changed ones first.
        if self.attributes:
            source = scd2.open_versions(self.keyed(self.members(staged)), load_time)
        else:
            source = self.rows(staged, load_time)
        # A single-column natural key identifies the same rows as its hash, so using it avoids hashing unchanged rows.
        merge_key = (
            self.name_of(*self.natural_key) if len(self.natural_key) == 1 else self.key
        )
        return scd2.build_change_set(target, source, merge_key, self.tracked, load_time)


CUSTOMER = Dimension(
    "customer",
    ("member_id",),
    "Borrowers, with their job and housing.",
    attributes=CUSTOMER_ATTRIBUTES,
    renamed={"member_id": "customer_id"},
    column_descriptions={"customer_id": "The borrower's number in the source systems."},
)
PURPOSE = Dimension("purpose", ("purpose",), "What the borrowed money is for.")
CREDITGRADE = Dimension(
    "creditgrade",
    ("grade", "sub_grade"),
    "Credit grades and sub-grades.",
    keeps_null_key=True,
)
LOANSTATUS = Dimension(
    "loanstatus",
    ("loan_status",),
    "Repayment statuses, each classed as good, bad or other.",
    derived={"loan_status_category": status_category()},
    column_descriptions={
        "loan_status_category": "One of 'Good Loan', 'Bad Loan' and 'Other'."
    },
)
TERM = Dimension("term", ("term",), "Loan terms, as the sources spell them.")
VERIFICATION = Dimension(
    "verification", ("verification_status",), "How the borrower's income was checked."
)
LOCATION = Dimension(
    "location", ("address_state",), "The states that borrowers live in."
)

# In the order of the fact table's key columns.
DIMENSIONS = (CUSTOMER, PURPOSE, CREDITGRADE, LOANSTATUS, TERM, VERIFICATION, LOCATION)
LABEL_DIMENSIONS = tuple(
    dimension for dimension in DIMENSIONS if dimension is not CUSTOMER
)
DIMENSION_KEYS = tuple(dimension.key for dimension in DIMENSIONS)


def summarize_labels(
    staged: DataFrame, dimensions: Sequence[Dimension]
) -> dict[str, DataFrame]:
    """Compute the distinct active labels of dimensions without attributes in a single pass over the staged rows.

    Returns a small DataFrame per table name that can replace the staged rows when building that dimension.
    """
    key_columns = list(
        dict.fromkeys(
            column for dimension in dimensions for column in dimension.natural_key
        )
    )
    stack_rows = (
        [
            text(dimension.table),
            *(
                column if column in dimension.natural_key else "NULL"
                for column in key_columns
            ),
        ]
        for dimension in dimensions
    )
    labels = materialize(
        filter_active(staged)
        .selectExpr(stack(stack_rows, "dimension", *key_columns))
        .distinct()
    )
    staged_labels = labels.selectExpr("*", "false AS is_deleted")
    return {
        dimension.table: staged_labels.filter(f"dimension = {text(dimension.table)}")
        for dimension in dimensions
    }
