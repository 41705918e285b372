"""The five regression methods, each described as a polynomial fit of ``v(y)`` on ``u(x)``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodline.functions.numbers import format_rounded


@dataclass(frozen=True)
class Curve:
    """A regression method that fits ``v`` on the given ``powers`` of ``u``. Expressions are SQL over x and y.

    ``spell`` formats the coefficients, in ascending order of power, as a formula for a chart legend.
    ``slope`` is the aggregate expression for the coefficient of ``u``, if Spark can compute it directly.
    """

    name: str
    powers: range
    spell: Callable[[Column], Column]
    slope: str | None = None
    usable: str = "true"
    u: str = "x"
    v: str = "y"
    weight: str = "1D"
    y_from_v: str = "{}"

    @property
    def has_intercept(self) -> bool:
        """Whether the model has a constant term, which is required to shift u and v without changing the fit."""
        return 0 in self.powers


def _format_formula(template: str, *coefficients: Column) -> Column:
    return F.format_string(
        template, *(format_rounded(coefficient, 2) for coefficient in coefficients)
    )


LINEAR = Curve(
    "linear",
    range(2),
    lambda c: _format_formula("y = %sx + %s", c[1], c[0]),
    slope="regr_slope(y, x)",
)

THROUGH_ORIGIN = Curve(
    "linearThroughOrigin",
    range(1, 2),
    lambda c: _format_formula("y = %sx", c[1]),
    slope="try_divide(sum(x * y), sum(x * x))",
)

EXPONENTIAL = Curve(
    "exponential",
    range(2),
    lambda c: _format_formula("y = %se^(%sx)", F.exp(c[0]), c[1]),
    usable="y > 0",
    v="ln(y)",
    weight="y",
    y_from_v="exp({})",
)

LOGARITHMIC = Curve(
    "logarithmic",
    range(2),
    lambda c: _format_formula("y = %s + %sln(x)", c[0], c[1]),
    slope="regr_slope(y, ln(x))",
    usable="x > 0",
    u="ln(x)",
)


def polynomial(order: int = 2) -> Curve:
    """Return a polynomial curve of the given order. Higher-order coefficients are formatted with more decimals."""
    if order < 0:
        raise ValueError("the order of a polynomial cannot be negative")

    def format_polynomial(coefficients: Column) -> Column:
        powers = range(order, -1, -1)
        template = " + ".join(
            {0: "%s", 1: "%sx"}.get(power, f"%sx^{power}") for power in powers
        )
        formatted = (
            format_rounded(coefficients[power], max(2, power + 1)) for power in powers
        )
        return F.format_string(f"y = {template}", *formatted)

    return Curve("polynomial", range(order + 1), format_polynomial)


METHODS = {
    curve.name: curve
    for curve in (LINEAR, THROUGH_ORIGIN, EXPONENTIAL, LOGARITHMIC, polynomial())
}


def get_curve(method: str, order: int = 2) -> Curve:
    """Look up a regression method by name. ``order`` applies only to the polynomial method."""
    if method not in METHODS:
        raise ValueError(
            f"unknown regression method {method!r}; choose from {list(METHODS)}"
        )
    return polynomial(order) if method == "polynomial" else METHODS[method]
