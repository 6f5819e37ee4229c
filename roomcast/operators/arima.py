"""Regression with ARIMA errors for per-device forecasting, vectorized over a batch of series.

Arrays have one row per series and one column per hour. Series are right-aligned, and NaN marks both
left padding and missing hours. Each row is fitted independently.

All observations are used, with no outlier removal. Missing hours are linearly interpolated by
elapsed time. An interpolated hour is included in the fit only within ``MAX_ORDER`` hours after an
observation, and no included hour depends on lags beyond ``LOOKBACK``. The remaining columns of a
long outage can therefore be dropped from the arrays without changing any result.

The differencing order is chosen by the KPSS test (Kwiatkowski et al., 1992), coefficients are
estimated by two-stage regression (Hannan and Rissanen, 1982), and ARMA orders are selected by AICc
(Hyndman and Khandakar, 2008).
"""

import numpy as np

MAX_ORDER = 5
MAX_DIFFERENCES = 2
LOOKBACK = 3 * MAX_ORDER + MAX_DIFFERENCES

_ORDERS = np.array(
    [(p, q) for p in range(MAX_ORDER + 1) for q in range(MAX_ORDER + 1 - p)]
)
_LAG_MASK = (np.arange(MAX_ORDER) < _ORDERS[:, :, None]).reshape(len(_ORDERS), -1)
_KPSS_CRITICAL_VALUE_5PCT = 0.463

# Ridge penalty that shrinks poorly identified coefficients, e.g. when weather data is missing.
_BASELINE_RIDGE = 0.1


def fit_batch(values: np.ndarray, regressors: np.ndarray, hours: np.ndarray) -> dict:
    """Fit ``values = regressors @ baseline + errors``, where the errors follow ARIMA(p, d, q).

    The first regressor must be the constant 1. ``ar`` includes the differencing polynomial, so it
    applies directly to ``recent_errors``. Both ``recent_`` arrays are ordered newest first.
    ``hours`` holds the hour index of each element of ``values``.
    """
    median = np.nanmedian(values, axis=1, keepdims=True)
    observed = ~np.isnan(values)
    valid_mask = (
        hours - np.maximum.accumulate(np.where(observed, hours, -np.inf), axis=1)
        <= MAX_ORDER
    )
    position = np.logical_or.accumulate(observed, axis=1).cumsum(axis=1)

    centred = np.where(observed, values - median, 0)
    baseline, errors = _fit_baseline(centred, regressors, observed, valid_mask, hours)
    baseline[:, 0] += median[:, 0]

    stationary = errors
    d = np.zeros(len(values), dtype=int)
    for n_diffs in range(MAX_DIFFERENCES):
        needs_diff = (d == n_diffs) & _is_nonstationary(
            stationary, valid_mask & (position > n_diffs)
        )
        differenced = np.diff(stationary, prepend=0) * (position > n_diffs + 1)
        stationary = np.where(needs_diff[:, None], differenced, stationary)
        d = d + needs_diff

    fit_mask = valid_mask & (position > MAX_ORDER)
    n_obs = (fit_mask & observed).sum(axis=1)
    order, ar, ma, shocks = _select_arma(stationary, valid_mask, fit_mask, n_obs)
    # Interpolation spreads a shock over adjacent hours, so sum over those too for the intervals.
    variance = (shocks**2 * fit_mask).sum(axis=1) / n_obs
    # Akaike's final prediction error corrects the in-sample variance for parameter estimation.
    n_params = order.sum(axis=1) + regressors.shape[-1]
    out_of_sample_variance = variance * (n_obs + n_params) / (n_obs - n_params)

    polynomial = np.pad(
        -ar, ((0, 0), (1, MAX_DIFFERENCES)), constant_values=((0, 0), (1, 0))
    )
    for n_diffs in range(MAX_DIFFERENCES):
        polynomial = np.where(
            (d > n_diffs)[:, None], np.diff(polynomial, prepend=0), polynomial
        )
    return {
        "p": order[:, 0],
        "d": d,
        "q": order[:, 1],
        "residual_rmse": np.sqrt(np.mean(shocks**2, axis=1, where=observed)),
        "sigma": np.sqrt(out_of_sample_variance),
        "baseline": baseline,
        "ar": -polynomial[:, 1:],
        "ma": ma,
        "recent_errors": errors[:, ::-1][:, : MAX_ORDER + MAX_DIFFERENCES],
        "recent_shocks": shocks[:, ::-1][:, :MAX_ORDER],
    }


def _fit_baseline(values, regressors, observed, valid_mask, hours):
    """Fit by least squares, then apply one Prais-Winsten step for autocorrelated errors."""

    def interpolate_residuals(baseline):
        residuals = values - (regressors @ baseline[..., None])[..., 0]
        rows = zip(hours, residuals, observed)
        return np.stack(
            [np.interp(t, t[mask], row[mask], left=0) for t, row, mask in rows]
        )

    errors = interpolate_residuals(
        _solve_ridge(
            *_build_normal_equations(regressors, values, observed), _BASELINE_RIDGE
        )
    )
    errors *= valid_mask
    autocorr = (errors[:, 1:] * errors[:, :-1]).sum(axis=1) / (
        (errors**2).sum(axis=1) + 1e-12
    )

    last_obs_col = np.maximum.accumulate(
        np.where(observed, np.arange(values.shape[1]), -1), axis=1
    )
    prev_obs_col = np.pad(last_obs_col[:, :-1], ((0, 0), (1, 0)), constant_values=-1)
    prev_idx = (np.arange(len(values))[:, None], prev_obs_col)
    rho = autocorr.clip(0, 0.98)[:, None] ** abs(hours - hours[prev_idx]) * (
        prev_obs_col >= 0
    )
    whitened = _build_normal_equations(
        regressors - rho[..., None] * regressors[prev_idx],
        values - rho * values[prev_idx],
        observed / (1 - rho**2),
    )
    baseline = _solve_ridge(*whitened, _BASELINE_RIDGE)
    return baseline, interpolate_residuals(baseline)


def _is_nonstationary(series, valid_mask):
    """Return whether the KPSS test rejects level stationarity for each series."""
    length = valid_mask.sum(axis=1)
    centred = (series - (series.sum(axis=1) / length)[:, None]) * valid_mask
    bandwidth = np.floor(3 * np.sqrt(length) / 13)
    scaled_long_run_variance = (centred**2).sum(axis=1)
    for lag in range(1, int(bandwidth.max()) + 1):
        bartlett_weight = np.maximum(1 - lag / (bandwidth + 1), 0)
        scaled_long_run_variance += (
            2 * bartlett_weight * (centred[:, lag:] * centred[:, :-lag]).sum(axis=1)
        )
    kpss_numerator = (centred.cumsum(axis=1) ** 2 * valid_mask).sum(axis=1)
    return (
        kpss_numerator > _KPSS_CRITICAL_VALUE_5PCT * length * scaled_long_run_variance
    )


def _select_arma(series, valid_mask, fit_mask, hours):
    """Fit all (p, q) orders at once and return each series' stable fit with the lowest AICc."""
    lag_matrix = _build_lag_matrix(series, 2 * MAX_ORDER)
    long_ar = _solve_ridge(*_build_normal_equations(lag_matrix, series, fit_mask))
    initial_shocks = series - (lag_matrix @ long_ar[..., None])[..., 0]
    design_matrix = np.concatenate(
        [lag_matrix[..., :MAX_ORDER], _build_lag_matrix(initial_shocks, MAX_ORDER)],
        axis=-1,
    )
    gram, moment = _build_normal_equations(design_matrix, series, fit_mask)
    gram_mask = _LAG_MASK[:, :, None] & _LAG_MASK[:, None, :]
    ar, ma = np.split(
        _solve_ridge(gram[:, None] * gram_mask, moment[:, None] * _LAG_MASK), 2, axis=-1
    )

    stable = _is_stable(ar) & _is_stable(-ma)
    ma = ma * stable[..., None]
    shocks = series[:, None] - ar @ design_matrix[..., :MAX_ORDER].swapaxes(1, 2)
    for hour in range(1, series.shape[1]):
        lagged_shocks = shocks[..., hour - 1 :: -1][..., :MAX_ORDER]
        shocks[..., hour] -= np.einsum("...i,...i", lagged_shocks, ma[..., :hour])
        shocks[..., hour] *= valid_mask[:, hour, None]

    n_obs = hours[:, None]
    n_params = _ORDERS.sum(axis=1) + 1
    variance = (shocks**2 * fit_mask[:, None]).sum(axis=-1) / n_obs
    aicc = n_obs * np.log(variance + 1e-12) + 2 * n_params * n_obs / (
        n_obs - n_params - 1
    )
    order_idx = np.where(stable, aicc, np.inf).argmin(axis=1)
    best_idx = (np.arange(len(series)), order_idx)
    return _ORDERS[order_idx], ar[best_idx], ma[best_idx], shocks[best_idx]


def _is_stable(coefficients):
    """Check AR stability, which holds iff all partial autocorrelations lie within (-1, 1)."""
    stable = np.ones(coefficients.shape[:-1], dtype=bool)
    for lag in reversed(range(MAX_ORDER)):
        stable &= np.abs(coefficients[..., lag]) < 0.995
        pacf = (coefficients[..., lag] * stable)[..., None]
        lower_order = coefficients[..., :lag]
        coefficients = (lower_order + pacf * lower_order[..., ::-1]) / (1 - pacf**2)
    return stable


def _build_lag_matrix(series, n_lags):
    padded = np.pad(series, ((0, 0), (n_lags, 0)))
    return np.lib.stride_tricks.sliding_window_view(padded, n_lags, axis=1)[
        :, :-1, ::-1
    ].copy()


def _build_normal_equations(design_matrix, target, weights):
    weighted = (design_matrix * weights[..., None]).swapaxes(1, 2)
    return weighted @ design_matrix, (weighted @ target[..., None])[..., 0]


def _solve_ridge(gram, moment, ridge=1e-12):
    ridge = ridge + 1e-9 * np.trace(gram, axis1=-2, axis2=-1)[..., None, None]
    return np.linalg.solve(gram + ridge * np.eye(gram.shape[-1]), moment[..., None])[
        ..., 0
    ]
