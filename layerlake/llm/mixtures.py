"""Fitting a mixture of known components to the observations of one document."""

from typing import NamedTuple

import numpy as np

# Convergence tolerance on the gap to the maximum log-likelihood: a fixed term plus a term per observation.
_BASE_TOLERANCE = 0.5
_TOLERANCE_PER_OBSERVATION = 1e-4


class Mixture(NamedTuple):
    """The selected components, their `shares` in descending order, and the confidence in the top component."""

    members: list[int]
    shares: list[float]
    score: float


def select_mixture(
    likelihoods: np.ndarray, counts: np.ndarray, sizes: np.ndarray, penalty: float
) -> Mixture:
    """Select the components (columns) that explain the observations (rows) by penalised likelihood.

    Uses greedy forward selection, starting from the best single component. Candidates are tried in
    descending order of an upper bound on their log-likelihood gain, and accepted if the actual gain
    exceeds the complexity penalty. `counts` holds the frequency of each observation, and `sizes`
    weights the observations when computing shares.
    """
    n_observations = counts.sum()
    min_gain = penalty + 0.5 * np.log(n_observations)
    component_logliks = counts @ np.log(likelihoods)
    selected, proportions, loglik = (
        [int(component_logliks.argmax())],
        np.ones(1),
        component_logliks.max(),
    )
    evaluated = list(selected)
    while True:
        ratios = likelihoods / (likelihoods[:, selected] @ proportions)[:, None]
        gradient_bounds = n_observations * np.log(counts @ ratios / n_observations)
        gain_bounds = np.minimum(
            counts @ np.log(np.maximum(ratios, 1)), gradient_bounds
        )
        gain_bounds[evaluated] = -np.inf
        if gain_bounds.max() <= min_gain:
            break
        evaluated.append(int(gain_bounds.argmax()))
        trial_components = [*selected, evaluated[-1]]
        initial_proportions = np.append(0.95 * proportions, 0.05)
        trial_proportions, trial_loglik = fit_proportions(
            likelihoods[:, trial_components],
            counts,
            initial_proportions,
            must_beat=loglik + min_gain,
        )
        if trial_loglik > loglik + min_gain:
            selected, proportions, loglik = (
                trial_components,
                trial_proportions,
                trial_loglik,
            )
    if len(selected) == 1:
        return Mixture(
            selected, [1.0], float(1 / np.exp(component_logliks - loglik).sum())
        )
    selected_likelihoods = likelihoods[:, selected]
    shares = (
        proportions
        * (
            (counts * sizes / (selected_likelihoods @ proportions))
            @ selected_likelihoods
        )
        / (counts @ sizes)
    )
    order = np.lexsort((selected, -shares))
    return Mixture(
        [selected[index] for index in order],
        shares[order].tolist(),
        float(shares.max()),
    )


def fit_proportions(
    likelihoods: np.ndarray,
    counts: np.ndarray,
    proportions: np.ndarray,
    must_beat: float = -np.inf,
) -> tuple[np.ndarray, float]:
    """Run expectation-maximisation from `proportions` and return the fitted proportions and log-likelihood.

    The log-likelihood is concave, so its largest partial derivative bounds the remaining gain.
    Iteration stops once that bound is within tolerance or the log-likelihood cannot exceed `must_beat`.
    """
    n_observations = counts.sum()
    while True:
        mixture_likelihoods = likelihoods @ proportions
        loglik = counts @ np.log(mixture_likelihoods)
        gradient = (counts / mixture_likelihoods) @ likelihoods / n_observations
        gain_bound = n_observations * np.log(gradient.max())
        if (
            gain_bound <= _BASE_TOLERANCE + _TOLERANCE_PER_OBSERVATION * n_observations
            or loglik + gain_bound <= must_beat
        ):
            return proportions, float(loglik)
        proportions = proportions * gradient
