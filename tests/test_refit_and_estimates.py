"""The refit reaches the least log loss; the approximate count stays close to exact."""

from __future__ import annotations

import numpy as np

from loanpanel.operators import metrics
from loanpanel.operators.refit import fit_weights, mean_log_loss, pattern_counts, term_indicators
from loanpanel.operators.scoring import DEFAULT_SCORECARD, score_loan_months
from loanpanel.sources.snapshot import staged_origination, staged_performance


def newton_optimum(x: np.ndarray, y: np.ndarray, w: np.ndarray, iters: int = 100) -> float:
    """Least weighted mean log loss of a logistic model with intercept (ridge-free Newton)."""
    xi = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xi.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(xi @ beta)))
        grad = xi.T @ (w * (p - y))
        hess = (xi * (w * p * (1 - p))[:, None]).T @ xi + 1e-9 * np.eye(xi.shape[1])
        beta -= np.linalg.solve(hess, grad)
    p = np.clip(1 / (1 + np.exp(-(xi @ beta))), 1e-15, 1 - 1e-15)
    return float(-(w * (y * np.log(p) + (1 - y) * np.log(1 - p))).sum() / w.sum())


def test_refit_reaches_least_log_loss(spark, odd_dir):
    scored = score_loan_months(staged_performance(spark, odd_dir), staged_origination(spark, odd_dir))
    ind = term_indicators(scored).cache()
    counts = pattern_counts(ind)
    fitted = {r["term"]: r["weight"] for r in fit_weights(spark, counts).collect()}
    assert set(fitted) == {"intercept", *[t.name for t in DEFAULT_SCORECARD.terms]}
    card = {"intercept": DEFAULT_SCORECARD.intercept}
    card.update({t.name: t.weight for t in DEFAULT_SCORECARD.terms})
    fitted_loss = mean_log_loss(ind, fitted)
    card_loss = mean_log_loss(ind, card)
    rows = counts.collect()
    names = [t.name for t in DEFAULT_SCORECARD.terms]
    x = np.array([[r[n] for n in names] for r in rows])
    y = np.array([r["label"] for r in rows])
    w = np.array([r["weight"] for r in rows])
    best = newton_optimum(x, y, w)
    assert fitted_loss <= card_loss + 1e-12
    assert fitted_loss <= best * 1.001
    ind.unpersist()


def test_approx_loan_count_within_five_percent(spark, sf_dir):
    sp = staged_performance(spark, sf_dir)
    exact = {r[0]: r[1] for r in metrics.monthly_loan_count(sp).collect()}
    approx = {r[0]: r[1] for r in metrics.approx_monthly_loan_count(sp).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    doubled = metrics.approx_monthly_loan_count(sp.unionByName(sp)).collect()
    assert {r[0]: r[1] for r in doubled} == approx
