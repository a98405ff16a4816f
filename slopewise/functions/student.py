"""Student's t distribution."""

from __future__ import annotations

import math

import numpy as np

_QUADRATURE_NODES = 128

# The angle's density underflows to zero in double precision beyond this many standard deviations.
_INTEGRATION_CUTOFF = 40.0


def two_sided_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value for statistic `t` with `dof` degrees of freedom.

    Integrates the density of the angle `atan(t / sqrt(dof))`, which is proportional to `cos ** (dof - 1)`.
    Unlike a formula based on gamma functions, this loses no precision at billions of degrees of freedom.
    """
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_NODES)
    end = min(math.pi / 2, _INTEGRATION_CUTOFF / math.sqrt(dof))

    def integrate_tail(start: float) -> float:
        angles = start + (end - start) * (nodes + 1) / 2
        return (end - start) * float(
            weights @ np.exp((1 - dof) / 2 * np.log1p(np.tan(angles) ** 2))
        )

    return integrate_tail(
        min(end, math.atan(abs(t) / math.sqrt(dof)))
    ) / integrate_tail(0.0)
