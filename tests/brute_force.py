"""Brute-force reference implementations used to verify the library's optimized algorithms."""

from collections import defaultdict

import numpy as np


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def clusters(edges) -> list[list]:
    """Return the connected components as a sorted list of sorted node lists."""
    components = {}
    for left, right in edges:
        merged = components.get(left, frozenset([left])) | components.get(
            right, frozenset([right])
        )
        components.update(dict.fromkeys(merged, merged))
    return sorted(map(sorted, set(components.values())))


def solve_linear_system(terms, extra_diagonal: float = 0) -> dict:
    """Solve x[a] * (term count of a + extra_diagonal) = sum(constant + x[b]) over the terms (a, b, constant)."""
    index = {variable: i for i, variable in enumerate({term[0] for term in terms})}
    matrix = np.eye(len(index)) * extra_diagonal
    constants = np.zeros(len(index))
    for variable, other_variable, constant in terms:
        matrix[index[variable], index[variable]] += 1
        constants[index[variable]] += constant
        if other_variable is not None:
            matrix[index[variable], index[other_variable]] -= 1
    return dict(zip(index, np.linalg.solve(matrix, constants)))


def to_team_games(games) -> list[tuple]:
    """Expand each (season, week, home, away, home score, away score) to two (season, week, team, opponent, margin) rows."""
    return [
        team_game
        for *season_week, home, away, home_score, away_score in games
        for team_game in (
            (*season_week, home, away, home_score - away_score),
            (*season_week, away, home, away_score - home_score),
        )
    ]


def elo(results) -> list[tuple]:
    """Compute the weekly Elo rating history from (season, week, team, opponent, margin) rows."""
    games_by_week = defaultdict(list)
    ratings = defaultdict(lambda: 1500.0)
    history = []
    for season, week, *game in results:
        games_by_week[season, week].append(game)
    for season_week in sorted(games_by_week):
        residuals_by_team = defaultdict(list)
        for team, opponent, margin in games_by_week[season_week]:
            score = 1 if margin > 0 else 0.5 if margin == 0 else 0
            residuals_by_team[team].append(
                score - 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
            )
        for team, residuals in residuals_by_team.items():
            new_rating = ratings[team] + 20 * sum(residuals) / len(residuals)
            history.append(
                (*season_week, team, len(residuals), ratings[team], new_rating)
            )
            ratings[team] = new_rating
    return sorted(history)
