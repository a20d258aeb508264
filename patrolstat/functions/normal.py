"""Standard normal CDF and quantile as Spark column expressions.

Spark has no ``erf`` or normal quantile function, so both are rational
approximations evaluated with Horner's rule inside the JVM:

* quantile: Wichura, "Algorithm AS 241: The percentage points of the normal
  distribution", Applied Statistics 37 (1988), about 1e-16 relative;
* CDF: Hart's double-precision rational approximation (Hart et al.,
  *Computer Approximations*, 1968, in the form popularised by West, 2005),
  about 1e-14 absolute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# AS 241 coefficients, lowest power first.
# Central region |p - 0.5| <= 0.425, polynomial in r = 0.180625 - q^2.
AS241_A = [
    3.3871328727963666080e0,
    1.3314166789178437745e2,
    1.9715909503065514427e3,
    1.3731693765509461125e4,
    4.5921953931549871457e4,
    6.7265770927008700853e4,
    3.3430575583588128105e4,
    2.5090809287301226727e3,
]
AS241_B = [
    1.0,
    4.2313330701600911252e1,
    6.8718700749205790830e2,
    5.3941960214247511077e3,
    2.1213794301586595867e4,
    3.9307895800092710610e4,
    2.8729085735721942674e4,
    5.2264952788528545610e3,
]
# Intermediate tail, r = sqrt(-log(min(p, 1 - p))) - 1.6 for r <= 5.
AS241_C = [
    1.42343711074968357734e0,
    4.63033784615654529590e0,
    5.76949722146069140550e0,
    3.64784832476320460504e0,
    1.27045825245236838258e0,
    2.41780725177450611770e-1,
    2.27238449892691845833e-2,
    7.74545014278341407640e-4,
]
AS241_D = [
    1.0,
    2.05319162663775882187e0,
    1.67638483018380384940e0,
    6.89767334985100004550e-1,
    1.48103976427480074590e-1,
    1.51986665636164571966e-2,
    5.47593808499534494600e-4,
    1.05075007164441684324e-9,
]
# Far tail, r - 5 for r > 5.
AS241_E = [
    6.65790464350110377720e0,
    5.46378491116411436990e0,
    1.78482653991729133580e0,
    2.96560571828504891230e-1,
    2.65321895265761230930e-2,
    1.24266094738807843860e-3,
    2.71155556874348757815e-5,
    2.01033439929228813265e-7,
]
AS241_F = [
    1.0,
    5.99832206555887937690e-1,
    1.36929880922735805310e-1,
    1.48753612908506148525e-2,
    7.86869131145613259100e-4,
    1.84631831751005468180e-5,
    1.42151175831644588870e-7,
    2.04426310338993978564e-15,
]

# Hart's CDF coefficients, lowest power first: numerator and denominator of
# exp(-x^2/2) * P(x) / Q(x) for 0 <= x < 7.07106781186547.
HART_P = [
    220.206867912376,
    221.213596169931,
    112.079291497871,
    33.912866078383,
    6.37396220353165,
    0.700383064443688,
    3.52624965998911e-02,
]
HART_Q = [
    440.413735824752,
    793.826512519948,
    637.333633378831,
    296.564248779674,
    86.7807322029461,
    16.064177579207,
    1.75566716318264,
    8.83883476483184e-02,
]
SQRT_2PI = 2.506628274631


def _horner(coeffs: Sequence[float], x: Column) -> Column:
    acc = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of probability ``p`` (null outside (0, 1))."""
    q = p - 0.5
    r_central = F.lit(0.180625) - q * q
    central = q * _horner(AS241_A, r_central) / _horner(AS241_B, r_central)
    r_tail = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    mid = _horner(AS241_C, r_tail - 1.6) / _horner(AS241_D, r_tail - 1.6)
    far = _horner(AS241_E, r_tail - 5.0) / _horner(AS241_F, r_tail - 5.0)
    tail = F.when(r_tail <= 5.0, mid).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    value = F.when(F.abs(q) <= 0.425, central).otherwise(signed_tail)
    return F.when((p > 0) & (p < 1), value)


def normal_cdf(x: Column) -> Column:
    """Standard normal cumulative probability P(Z <= x)."""
    ax = F.abs(x)
    e = F.exp(-ax * ax / 2.0)
    near = e * _horner(HART_P, ax) / _horner(HART_Q, ax)
    cont = ax + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        cont = ax + F.lit(k) / cont
    far = e / cont / F.lit(SQRT_2PI)
    lower = F.when(ax > 37.0, F.lit(0.0)).when(ax < 7.07106781186547, near).otherwise(far)
    return F.when(x > 0, F.lit(1.0) - lower).otherwise(lower)
