"""Weak supervision: the accuracies of rules that vote or abstain, without true labels."""

from __future__ import annotations

import math
from dataclasses import dataclass

JUNK, ABSTAIN, GOOD = -1, 0, 1
# What is known of a rule before any text is seen, as votes on texts of each kind: it mostly
# abstains or is right, and seldom wrong.
PRIOR_RIGHT, PRIOR_ABSTAIN, PRIOR_WRONG = 8.0, 11.0, 1.0
STEPS = 100


@dataclass(frozen=True)
class VoteModel:
    """``prior``: the log-odds of a good text before its votes. ``weights[r][vote]``: what rule
    r's vote adds to them, which is more the more often it is cast on its own kind of text than on
    the other. Abstaining adds nothing, and neither does a misleading vote."""

    prior: float
    weights: list[dict[int, float]]

    def probability(self, votes) -> float:
        """That a text with these votes is good."""
        return 1 / (1 + math.exp(-self.prior - sum(w[v] for w, v in zip(self.weights, votes))))


def _weights(cast: dict[int, dict[int, float]]) -> dict[int, float]:
    """From how often a rule cast each vote on each kind of text."""
    texts = {kind: sum(votes.values()) for kind, votes in cast.items()}
    odds = {v: math.log(cast[GOOD][v] / texts[GOOD]) - math.log(cast[JUNK][v] / texts[JUNK]) for v in (JUNK, GOOD)}
    return {JUNK: min(0.0, odds[JUNK]), ABSTAIN: 0.0, GOOD: max(0.0, odds[GOOD])}


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], n_rules: int) -> VoteModel:
    """Expectation-maximisation over the patterns of votes and their counts: how likely each
    pattern's texts are good says how each rule votes on good and on junk texts, and that says
    how likely they are good.

    Accuracies are taken for good and junk texts apart, so a rule that nearly always votes good
    gains no trust from good texts being common. One that the others contradict loses weight."""
    def seen(r: int, good: list[float]) -> dict[int, dict[int, float]]:
        cast = {kind: {kind: PRIOR_RIGHT, ABSTAIN: PRIOR_ABSTAIN, -kind: PRIOR_WRONG} for kind in (JUNK, GOOD)}
        for (votes, n), p in zip(patterns, good):
            cast[GOOD][votes[r]] += n * p
            cast[JUNK][votes[r]] += n * (1 - p)
        return cast

    model = VoteModel(0.0, [_weights(seen(r, [])) for r in range(n_rules)])
    for _ in range(STEPS):
        good = [model.probability(votes) for votes, _ in patterns]
        n_good = sum(n * p for (_, n), p in zip(patterns, good))
        n_junk = sum(n for _, n in patterns) - n_good
        model = VoteModel(math.log((n_good + 1) / (n_junk + 1)), [_weights(seen(r, good)) for r in range(n_rules)])
    return model
