"""Annuity formulas. Rates are monthly; ``log1p`` and ``expm1`` preserve precision for rates near zero."""


def _discount_fraction(rate: str, months: str) -> str:
    return f"(-expm1(-{months} * log1p({rate})))"


def level_payment(rate: str, months: str) -> str:
    """Return the fixed monthly payment per unit of principal."""
    return f"if({rate} = 0, 1D / {months}, {rate} / {_discount_fraction(rate, months)})"


def remaining_balance(
    principal: str, rate: str, installment: str, num_payments: str
) -> str:
    """Return the outstanding balance after ``num_payments`` installments, or zero once the loan is repaid."""
    accumulation_factor = f"if({rate} = 0, {num_payments}, expm1({num_payments} * log1p({rate})) / {rate})"
    return f"greatest({principal} + ({principal} * {rate} - {installment}) * {accumulation_factor}, 0D)"


def rate_upper_bound(payment: str, months: str) -> str:
    """Return an upper bound on the rate whose ``level_payment`` is ``payment``.

    The level payment is convex in the rate, so it lies above its tangent at zero, and above the rate itself.
    """
    return f"least({payment}, 2 * ({payment} * {months} - 1) / ({months} + 1))"


def newton_rate_step(rate: str, payment: str, months: str) -> str:
    """Apply one Newton step toward the rate whose ``level_payment`` is ``payment``. Never overshoots from above."""
    discount = _discount_fraction(rate, months)
    slope = f"(1 - {months} * (1 - {discount}) / {discount} * ({rate} / (1 + {rate})))"
    return f"({rate} - ({rate} - {payment} * {discount}) / {slope})"
