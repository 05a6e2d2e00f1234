"""Standard normal distribution function and its inverse.

Neither Spark SQL nor numpy has ``erf``; these are closed-form
approximations: the CDF by Abramowitz and Stegun 26.2.17 (absolute error
below 7.5e-8) and the inverse by Wichura's algorithm AS 241 (PPND16, relative
error about 1e-16).  They work on numpy arrays.  ``normal_cdf`` and
``normal_ppf`` apply them to columns as vectorized functions: as column
expressions, their nested polynomials outgrow what Spark can compile.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Abramowitz and Stegun 26.2.17 coefficients.
_AS_P = 0.2316419
_AS_B = [0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429]

# Wichura AS 241 (PPND16) coefficients.
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def cdf(x: np.ndarray) -> np.ndarray:
    """P(Z <= x) for a standard normal Z."""
    ax = np.abs(x)
    t = 1.0 / (1.0 + _AS_P * ax)
    tail = np.exp(-ax * ax / 2.0) / np.sqrt(2.0 * np.pi) * np.polyval([*reversed(_AS_B), 0.0], t)
    return np.where(x >= 0, 1.0 - tail, tail)


def ppf(p: np.ndarray) -> np.ndarray:
    """The standard normal quantile of p, for 0 < p < 1."""
    def ratio(above: list[float], below: list[float], x: np.ndarray) -> np.ndarray:
        return np.polyval(above[::-1], x) / np.polyval(below[::-1], x)

    q = p - 0.5
    r = np.sqrt(-np.log(np.minimum(p, 1.0 - p)))
    tail = np.where(r <= 5.0, ratio(_C, _D, r - 1.6), ratio(_E, _F, r - 5.0))
    return np.where(np.abs(q) <= 0.425, q * ratio(_A, _B, 0.180625 - q * q), np.sign(q) * tail)


@F.pandas_udf(DoubleType())
def normal_cdf(x: pd.Series) -> pd.Series:
    return pd.Series(cdf(x.to_numpy()))


@F.pandas_udf(DoubleType())
def normal_ppf(p: pd.Series) -> pd.Series:
    return pd.Series(ppf(p.to_numpy()))
