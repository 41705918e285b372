"""Least-squares curve fitting over many groups of ``(x, y)`` points at once.

The first aggregation computes each group's centre and scale, along with the linear fits. Other
curves need a second aggregation, which builds the normal equations from the centred and scaled values.
One large group therefore costs no more than many small ones, and multiple methods share the same
passes over the data. Groups are identified by one or more non-null ``keys``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import comb

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions.sql_text import sql_array, sql_struct
from moodline.operators.curves import Curve
from moodline.operators.layout import evaluate_once
from moodline.operators.lookup import lookup_join
from moodline.sources.scratch import materialize

# RMSE values that differ by less than this fraction of the largest absolute y are treated as ties.
RANK_TOLERANCE = 1e-9
# Normal equations lose precision when x values cluster. Elimination then shrinks a pivot below this relative size.
ILL_CONDITIONED_PIVOT = 1e-4


def fit_curves(
    points: DataFrame, keys: Sequence[str], curves: Sequence[Curve]
) -> DataFrame:
    """Return ``point_count``, ``coefficients`` and ``expression`` per group and curve, omitting underdetermined fits.

    Coefficients are ordered by ascending power; for the exponential curve, the first is a logarithm.
    """
    fits = _build_fits(curves)
    return _format_fit_results(_fit_groups(points, keys, fits), keys, fits)


def trend_lines(
    points: DataFrame, keys: Sequence[str], curve: Curve
) -> tuple[DataFrame, DataFrame]:
    """Return the ``fit_curves`` result, and the ``row_count`` and ``fitted`` y for each distinct ``x`` in the fit."""
    (fit,) = fits = _build_fits([curve])
    states = materialize(_fit_groups(points, keys, fits))
    x_counts = (
        points.filter(curve.usable)
        .groupBy(*keys, "x")
        .agg(F.count("*").alias("row_count"))
    )
    with_fit = _join_fits(x_counts, states, keys, fits).filter(
        f"{fit.state} IS NOT NULL"
    )
    line = with_fit.selectExpr(
        *x_counts.columns, f"{curve.y_from_v.format(fit.value())} AS fitted"
    )
    return _format_fit_results(states, keys, fits), line


def _format_fit_results(
    states: DataFrame, keys: Sequence[str], fits: list[_CurveFit]
) -> DataFrame:
    with_coefficients = evaluate_once(
        states, "_per_curve", F.expr(sql_array(fit.coefficients() for fit in fits))
    )
    results = [
        F.struct(
            F.lit(fit.curve.name).alias("method_name"),
            F.col(f"{fit.state}.point_count"),
            F.col("_per_curve")[i].alias("coefficients"),
            fit.curve.spell(F.col("_per_curve")[i]).alias("expression"),
        )
        for i, fit in enumerate(fits)
    ]
    return with_coefficients.select(*keys, F.inline(F.array(*results))).filter(
        F.col("point_count").isNotNull()
    )


def fitted_points(
    points: DataFrame,
    keys: Sequence[str],
    curves: Sequence[Curve],
    min_distinct_x: int = 0,
) -> DataFrame:
    """Return one row per point and curve fitted to it, with ``method_name``, ``fitted`` and ``residual``."""
    fits = _build_fits(curves)
    states = _fit_groups(points, keys, fits, min_distinct_x)
    predictions = sql_array(
        sql_struct(
            method_name=f"'{fit.curve.name}'",
            _used=f"{fit.state} IS NOT NULL AND {fit.curve.usable}",
            fitted=fit.curve.y_from_v.format(fit.value()),
        )
        for fit in fits
    )
    exploded = _join_fits(points, states, keys, fits).selectExpr(
        *points.columns, f"inline({predictions})"
    )
    return (
        exploded.filter("_used")
        .drop("_used")
        .withColumn("residual", F.col("y") - F.col("fitted"))
    )


def rank_curves(
    points: DataFrame,
    keys: Sequence[str],
    curves: Sequence[Curve],
    min_distinct_x: int = 0,
) -> DataFrame:
    """Return each curve's ``rmse`` and ``rank_no`` per group. Curves tied within the tolerance share a rank."""
    errors = (
        fitted_points(points, keys, curves, min_distinct_x)
        .groupBy(*keys, "method_name")
        .agg(
            F.count("*").alias("point_count"),
            F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
            (F.max(F.abs("y")) * RANK_TOLERANCE).alias("slack"),
        )
    )
    with_group_errors = errors.withColumn(
        "rivals", F.collect_list("rmse").over(Window.partitionBy(*keys))
    )
    lower_errors = F.filter(
        "rivals", lambda other_rmse: F.col("rmse") - other_rmse > F.col("slack")
    )
    return with_group_errors.withColumn("rank_no", F.size(lower_errors) + 1).drop(
        "rivals", "slack"
    )


@dataclass(frozen=True)
class _CurveFit:
    """Builds the SQL that fits one curve. ``state`` names the struct column holding each group's current fit.

    The struct represents ``v = level + sum(terms[i] * t^powers[i])`` with ``t = (u - centre) / scale``.
    Its ``basis`` field holds the basis polynomials for the next pass in the same form,
    and ``shaky`` flags an ill-conditioned fit that needs that pass.
    """

    curve: Curve
    state: str

    def start(self) -> str:
        """Return the aggregate SQL for the initial state, which is null for groups with too few distinct x values."""
        curve, agg = self.curve, self._over_usable
        min_u = agg("min", curve.u)
        max_u = agg("max", curve.u)
        if curve.has_intercept:
            centre = f"try_divide({agg('sum', f'{curve.weight} * {curve.u}')}, {agg('sum', curve.weight)})"
            scale, level = f"({max_u} - {min_u})" if 1 in curve.powers else "1D", agg(
                "avg", curve.v
            )
        else:
            centre, scale, level = "0D", f"greatest(abs({min_u}), abs({max_u}))", "0D"
        state = sql_struct(
            point_count=agg("count", "*"),
            centre=centre,
            scale=scale,
            level=level,
            terms=sql_array(
                f"{curve.slope} * {scale}" if curve.slope and p == 1 else "0D"
                for p in curve.powers
            ),
            basis=sql_array(
                sql_array("1D" if p == q else "0D" for q in curve.powers)
                for p in curve.powers
            ),
            shaky="false",
        )
        is_determined = (
            f"{scale} > 0"
            if len(curve.powers) <= 2
            else _has_distinct_x(len(curve.powers), curve.usable)
        )
        return f"if({is_determined}, {state}, NULL) AS {self.state}"

    def refine(self) -> str:
        """Return the aggregate SQL that fits the residuals and adds the correction to the current terms.

        Each equation is augmented with its basis polynomial. Elimination orthogonalizes these over the
        group's points, so each weight takes a single division, and another pass in this basis
        is well conditioned even when the x values are tightly clustered.
        """
        indices, size = self._places, len(self._places)

        def update_term(j: int) -> str:
            weights = (
                f"zeroifnull(try_divide(system[{i}][{size}], system[{i}][{i}]))"
                for i in indices
            )
            corrections = (
                f"{weight} * system[{i}][{size + 1 + j}]"
                for i, weight in enumerate(weights)
            )
            return f"{self._current(f'terms[{j}]')} + ({' + '.join(corrections)})"

        basis = f"transform(system, row -> slice(row, {size + 2}, {size}))"
        equations = [self._equation(i) for i in indices]
        is_unstable = " OR ".join(
            f"system[{i}][{i}] < {ILL_CONDITIONED_PIVOT} * {equations[i][i]}"
            for i in indices
        )
        refined_state = self._next_state(
            sql_array(map(update_term, indices)), basis, is_unstable
        )
        return f"{_gaussian_elimination_sql(list(map(sql_array, equations)), refined_state)} AS {self.state}"

    def keep(self) -> str:
        """Return the aggregate SQL that carries a completed fit through a pass without refining it."""
        terms = sql_array(self._current(f"terms[{i}]") for i in self._places)
        return f"{self._next_state(terms, basis='array(array(0D))', shaky='false')} AS {self.state}"

    def t(self) -> str:
        """Return SQL for a point's centred and scaled ``t``, aliased to the column ``value`` and ``refine`` read."""
        return f"({self.curve.u} - {self.state}.centre) / {self.state}.scale AS {self.state}_t"

    def value(self) -> str:
        """Return SQL for the fitted ``v`` of a point."""
        return f"({self.state}.level + {self._at_point('terms', len(self._places))})"

    def coefficients(self) -> str:
        """Return SQL for the coefficients of u^0, u^1 and so on, with centring and scaling undone."""
        state, powers = self.state, self.curve.powers

        def build_coefficient(degree: int) -> str:
            summands = [
                f"{comb(power, degree)} * {state}.terms[{i}]"
                f" * try_divide(pow(-{state}.centre, {power - degree}), pow({state}.scale, {power}))"
                for i, power in enumerate(powers)
                if power >= degree
            ]
            return " + ".join(summands if degree else [*summands, f"{state}.level"])

        return sql_array(build_coefficient(power) for power in range(powers.stop))

    @property
    def _places(self) -> range:
        return range(len(self.curve.powers))

    def _equation(self, row: int) -> list[str]:
        """Return one basis polynomial's inner products with the basis and the residual, then its coefficients."""
        basis = [self._at_point(f"basis[{i}]", i + 1) for i in self._places]
        residual = f"({self.curve.v} - {self.state}.level - {self._at_point('terms', len(basis))})"
        # Sort the operands so that symmetric products have identical SQL and Spark aggregates them only once.
        products = [
            " * ".join(sorted([basis[row], other])) for other in [*basis, residual]
        ]
        sums = [
            self._over_usable("sum", f"{self.curve.weight} * {product}")
            for product in products
        ]
        return [
            *sums,
            *(
                self._current(f"basis[{row}][{i}]") if i <= row else "0D"
                for i in self._places
            ),
        ]

    def _at_point(self, polynomial: str, num_terms: int) -> str:
        """Return SQL that evaluates the first ``num_terms`` terms of a state polynomial at a point."""
        powers = self.curve.powers[:num_terms]
        terms = (
            f"{self.state}.{polynomial}[{i}]" + f" * {self.state}_t" * power
            for i, power in enumerate(powers)
        )
        return f"({' + '.join(terms)})"

    def _next_state(self, terms: str, basis: str, shaky: str) -> str:
        fixed = {
            field: self._current(field)
            for field in ("point_count", "centre", "scale", "level")
        }
        return f"if({fixed['point_count']} > 0, {sql_struct(**fixed, terms=terms, basis=basis, shaky=shaky)}, NULL)"

    def _current(self, field: str) -> str:
        """Return SQL that reads a state field. The state is constant within a group, so ``max`` just selects it."""
        return f"max({self.state}.{field})"

    def _over_usable(self, agg_func: str, expr: str) -> str:
        return f"{agg_func}({expr}) FILTER (WHERE {self.curve.usable})"


def _build_fits(curves: Sequence[Curve]) -> list[_CurveFit]:
    return [_CurveFit(curve, f"fit_{i}") for i, curve in enumerate(curves)]


def _fit_groups(
    points: DataFrame,
    keys: Sequence[str],
    fits: list[_CurveFit],
    min_distinct_x: int = 0,
) -> DataFrame:
    """Return one row per group with the state of every fit."""
    can_fit = F.expr(
        _has_distinct_x(min_distinct_x) if min_distinct_x else "true"
    ).alias("_enough")
    states = (
        points.groupBy(*keys)
        .agg(can_fit, *(F.expr(fit.start()) for fit in fits))
        .filter("_enough")
        .drop("_enough")
    )

    def refine_states(current_states: DataFrame, checkpoint: bool = True) -> DataFrame:
        agg_exprs = (
            F.expr(fit.keep() if fit.curve.slope else fit.refine()) for fit in fits
        )
        return (
            _join_fits(points, current_states, keys, fits, checkpoint)
            .groupBy(*keys)
            .agg(*agg_exprs)
        )

    if not all(fit.curve.slope for fit in fits):
        states = refine_states(states)
    if all(len(fit.curve.powers) <= 2 for fit in fits):
        return states
    # Only ill-conditioned groups need a third pass over their points to fit the residuals.
    states = materialize(states)
    is_unstable = F.expr(" OR ".join(f"{fit.state}.shaky IS TRUE" for fit in fits))
    if states.filter(is_unstable).isEmpty():
        return states
    return states.filter(~is_unstable).union(
        refine_states(states.filter(is_unstable), checkpoint=False)
    )


def _join_fits(
    points: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    fits: list[_CurveFit],
    checkpoint: bool = True,
) -> DataFrame:
    return lookup_join(points, states, keys, checkpoint=checkpoint).selectExpr(
        "*", *(fit.t() for fit in fits)
    )


def _has_distinct_x(min_count: int, condition: str = "true") -> str:
    # A theta sketch is exact below its nominal size and, unlike count(DISTINCT), avoids shuffling the points.
    lg_nom_entries = max(4, min_count.bit_length() + 1)
    return f"theta_sketch_estimate(theta_sketch_agg(x, {lg_nom_entries}) FILTER (WHERE {condition})) >= {min_count}"


def _gaussian_elimination_sql(equations: Sequence[str], result_expr: str) -> str:
    """Return SQL that runs forward elimination and evaluates ``result_expr`` on the resulting ``system``.

    Normal equations are positive definite, so the diagonal entries can be used as pivots.
    """
    reduced_row = "zip_with(row, system[p], (own, pivot) -> own - zeroifnull(try_divide(row[p], system[p][p])) * pivot)"
    return f"""aggregate(sequence(0, {len(equations) - 1}), {sql_array(equations)},
        (system, p) -> transform(system, (row, r) -> if(r > p, {reduced_row}, row)), system -> {result_expr})"""
