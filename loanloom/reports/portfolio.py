"""Portfolio size and composition reports. Window functions run only on pre-aggregated totals."""

from pyspark.sql import DataFrame

from loanloom.functions.calendar import period_start
from loanloom.functions.loans import is_charged_off, is_open, status_category
from loanloom.functions.sql import exprs

MIX_COLUMNS = ("address_state", "purpose", "term", "verification_status")


def category_kpis(loans: DataFrame) -> DataFrame:
    """Return loan count, funded and received amounts, and average rate and DTI for good, bad and other loans."""
    totals = loans.groupBy(*exprs(f"{status_category()} AS category")).agg(
        *exprs(
            "count(*) AS loan_count",
            "sum(loan_amount) AS funded_amount",
            "sum(total_payment) AS received_amount",
            "avg(int_rate) AS avg_int_rate",
            "avg(dti) AS avg_dti",
        )
    )
    # The unpartitioned window processes at most four rows.
    share = "loan_count / sum(loan_count) OVER () AS loan_share"
    return totals.selectExpr(
        "category", "loan_count", share, "* EXCEPT (category, loan_count)"
    )


def monthly_issuance(loans: DataFrame) -> DataFrame:
    """Return loan counts and amounts per issue month, with year-to-date funding and the month-over-month ratio."""
    monthly_totals = (
        loans.groupBy(*exprs(f"{period_start('issue_date', 'month')} AS issue_month"))
        .agg(
            *exprs(
                "count(*) AS loan_count",
                "coalesce(sum(loan_amount), 0) AS funded_amount",
                "coalesce(sum(total_payment), 0) AS received_amount",
            )
        )
        .filter("issue_month IS NOT NULL")
    )
    # The windows process only one row per calendar month.
    is_consecutive = (
        "add_months(lag(issue_month) OVER (ORDER BY issue_month), 1) = issue_month"
    )
    prior_month_funded = (
        f"if({is_consecutive}, lag(funded_amount) OVER (ORDER BY issue_month), NULL)"
    )
    return monthly_totals.selectExpr(
        "*",
        "sum(funded_amount) OVER (PARTITION BY year(issue_month) ORDER BY issue_month) AS ytd_funded",
        f"try_divide(funded_amount, {prior_month_funded}) AS funded_ratio",
    )


def mix_cube(loans: DataFrame) -> DataFrame:
    """Return loan counts, exact distinct borrower counts and funded amounts for every subset of ``MIX_COLUMNS``.

    The cube expands its input 16 times. Most borrowers appear in only one cell at the finest grain, so their counts
    are additive and can be pre-aggregated. Only the remaining borrowers enter the cube by id.
    """
    member_totals = loans.groupBy(*MIX_COLUMNS, "member_id").agg(
        *exprs(
            "count(*) AS loans",
            f"count_if({is_charged_off()}) AS bad",
            "sum(loan_amount) AS amount",
        )
    )
    cells = (
        member_totals.selectExpr(
            "*",
            "if(count(*) OVER (PARTITION BY member_id) > 1, member_id, NULL) AS shared_member",
        )
        .groupBy(*MIX_COLUMNS, "shared_member")
        .agg(
            *exprs(
                "count(member_id) - count(shared_member) AS sole_members",
                *(
                    f"sum({measure}) AS {measure}"
                    for measure in ("loans", "bad", "amount")
                ),
            )
        )
    )
    cube = cells.cube(*MIX_COLUMNS).agg(
        *exprs(
            "int(grouping_id()) AS rolled_up",
            "sum(loans) AS loan_count",
            "sum(sole_members) + count(DISTINCT shared_member) AS borrower_count",
            "sum(bad) AS bad_count",
            "sum(amount) AS funded_amount",
        )
    )
    return cube.selectExpr("rolled_up", "* EXCEPT (rolled_up)")


def top_borrowers(loans: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` borrowers by open loan exposure in each state, with their share of the state's total.

    Spark applies the ``position`` limit before the shuffle, so no single task receives all of a large state's rows.
    """
    exposures = (
        loans.filter(
            f"member_id IS NOT NULL AND address_state IS NOT NULL AND loan_amount > 0 AND {is_open()}"
        )
        .groupBy("address_state", "member_id")
        .agg(*exprs("count(*) AS open_loans", "sum(loan_amount) AS exposure"))
    )
    rank = "row_number() OVER (PARTITION BY address_state ORDER BY round(exposure, 2) DESC, member_id)"
    top_exposures = exposures.selectExpr("*", f"{rank} AS position").filter(
        f"position <= {top_n}"
    )
    state_totals = exposures.groupBy("address_state").agg(
        *exprs("sum(exposure) AS state_exposure")
    )
    return top_exposures.join(state_totals, "address_state").selectExpr(
        "address_state",
        "position",
        "member_id",
        "open_loans",
        "exposure",
        "exposure / state_exposure AS state_share",
    )
