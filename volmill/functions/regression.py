"""Weighted least squares from centred moments, which can be merged pairwise (Chan, Golub and LeVeque, 1979).

A moments struct holds the total weight ``w``, the highest-weight point ``(x, y)``, the mean ``(u, v)`` relative to that
point, and the centred sums ``uu`` and ``uv``. Differences are therefore only taken between nearby values. This preserves
precision when points nearly coincide, and when the rounding error of a high-weight point would dominate low-weight ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_MOMENTS = "struct(0D AS w, double(NULL) AS x, double(NULL) AS y, 0D AS u, 0D AS v, 0D AS uu, 0D AS uv)"


def _fold_moments(element_expr: str, field_exprs: dict[str, str]) -> Column:
    weight_ratio = "coalesce(try_divide(b.w, a.w + b.w), 0D)"
    du, dv = (
        f"(coalesce(b.{axis} - a.{axis}, 0D) + ({field_exprs[mean]} - a.{mean}))"
        for axis, mean in ("xu", "yv")
    )
    merge_expr = (
        f"struct(a.w + b.w AS w, coalesce(a.x, b.x) AS x, coalesce(a.y, b.y) AS y,"
        f" a.u + {du} * {weight_ratio} AS u, a.v + {dv} * {weight_ratio} AS v,"
        f" a.uu + {field_exprs['uu']} + {du} * {du} * a.w * {weight_ratio} AS uu,"
        f" a.uv + {field_exprs['uv']} + {du} * {dv} * a.w * {weight_ratio} AS uv)"
    )
    return F.expr(
        f"aggregate(sort_array(collect_list({element_expr}), false), {EMPTY_MOMENTS}, (a, b) -> {merge_expr})"
    )


def aggregate_moments(point: str) -> Column:
    """Aggregate a bounded number of ``(w, x, y)`` structs into moments, ignoring nulls."""
    return _fold_moments(point, dict.fromkeys(("u", "v", "uu", "uv"), "0D"))


def merge_moments(moments: str) -> Column:
    """Aggregate a bounded number of partial moments into one moments struct."""
    return _fold_moments(
        moments, {name: f"b.{name}" for name in ("u", "v", "uu", "uv")}
    )


def regression_slope(moments: str) -> Column:
    """Return the slope of the line fitted with an intercept, or null if ``x`` has zero variance."""
    return F.expr(f"try_divide({moments}.uv, {moments}.uu)")
