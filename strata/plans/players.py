"""Player x season panels.

The input holds one wide row per (player, measure) with a column per season.
``player_panel_cells`` turns it into one long row per (player, measure,
season); the rate reports then pivot measures back into columns with one
conditional aggregate per (player, season), which needs a single shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import top_k_per_group
from strata.sources.tables import read_table

SEASONS = list(range(2005, 2015))
MEASURES = ["Salary", "Games", "MinutesPlayed", "FieldGoals", "FieldGoalAttempts", "Points",
            "FreeThrows", "FreeThrowAttempts"]


def player_panel_cells(stats: DataFrame, seasons: list[int] = SEASONS) -> DataFrame:
    """One row per (player, measure, season); NULL cells are kept."""
    rows = stats.dropDuplicates(["player_id", "measure"])
    cells = F.array(*[F.struct(F.lit(s).alias("season"), F.col(f"y{s}").cast("double").alias("value"))
                      for s in seasons])
    return rows.select("player_id", "player", "measure", F.inline(cells))


def panel_to_wide(cells: DataFrame, seasons: list[int] = SEASONS) -> DataFrame:
    """Inverse of ``player_panel_cells``: back to one row per (player, measure)."""
    return (cells.groupBy("player_id", "player", "measure")
            .pivot("season", seasons).agg(F.first("value"))
            .select("player_id", "player", "measure",
                    *[F.col(str(s)).alias(f"y{s}") for s in seasons]))


def _measures_by_season(cells: DataFrame, measures: list[str]) -> DataFrame:
    return cells.groupBy("player_id", "season").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in measures],
        *[F.count_if(F.col("measure") == m).alias(f"__has_{m}") for m in measures])


def _div(a, b):
    return F.try_divide(F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b)


def player_efficiency(cells: DataFrame) -> DataFrame:
    """Per-game rates, shooting accuracies and points per field goal; any 0 or NULL divisor gives NULL."""
    w = _measures_by_season(cells, MEASURES)
    return w.select(
        "player_id", F.col("season").cast("int"),
        _div("FieldGoals", "Games").alias("fg_per_game"),
        _div("FieldGoalAttempts", "Games").alias("fga_per_game"),
        _div("Points", "Games").alias("points_per_game"),
        _div("FreeThrowAttempts", "Games").alias("fta_per_game"),
        _div("FieldGoals", "FieldGoalAttempts").alias("fg_accuracy"),
        _div("FreeThrows", "FreeThrowAttempts").alias("ft_accuracy"),
        _div("Points", "FieldGoals").alias("points_per_fg"),
        _div(F.col("Points") - F.col("FreeThrows"), "FieldGoals").alias("points_per_fg_no_ft"))


def salary_per_game(cells: DataFrame, digits: int = 2) -> DataFrame:
    """Salary over games, rounded half-even, for player-seasons with both cells."""
    w = _measures_by_season(cells, ["Salary", "Games"])
    return (w.where((F.col("__has_Salary") > 0) & (F.col("__has_Games") > 0))
            .select("player_id", F.col("season").cast("int"),
                    F.bround(_div("Salary", "Games"), digits).alias("salary_per_game")))


def player_top_scorers(efficiency: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best scorers per game in each season (ties by player id)."""
    data = efficiency.where(F.col("points_per_game").isNotNull()).select("season", "player_id", "points_per_game")
    top = top_k_per_group(data, ["season"], [F.col("points_per_game").desc(), F.col("player_id").asc()],
                          k, salt_cols=["player_id"])
    return top.select("season", "rank", "player_id", "points_per_game")


def player_season_components(cells: DataFrame, count: int = 3) -> DataFrame:
    """Scores of each complete player-season on the first principal components of its standardised measures.

    The correlations come from one aggregate; only that 8 x 8 matrix is decomposed outside Spark.
    """
    finite = F.lit(True)
    for m in MEASURES:
        finite = finite & (F.abs(F.col(m)) < float("inf"))  # NaN counts as greater
    rows = _measures_by_season(cells, MEASURES).where(finite)
    pairs = [(a, b) for a in MEASURES for b in MEASURES if a < b]
    stats = rows.agg(*[F.avg(m).alias(f"mean_{m}") for m in MEASURES], *[F.stddev_samp(m).alias(f"sd_{m}") for m in MEASURES],
                     *[F.corr(a, b).alias(f"{a}_{b}") for a, b in pairs]).first()
    varying = {m for m in MEASURES if stats[f"sd_{m}"]}
    matrix = np.diag([1.0 if m in varying else 0.0 for m in MEASURES])
    for a, b in pairs:
        if a in varying and b in varying:
            i, j = MEASURES.index(a), MEASURES.index(b)
            matrix[i, j] = matrix[j, i] = stats[f"{a}_{b}"]
    loadings = np.linalg.eigh(matrix)[1][:, ::-1][:, :count]  # by falling variance
    loadings = loadings * np.sign(loadings[np.abs(loadings).argmax(axis=0), range(count)])

    def score(weights) -> Column:
        parts = [(F.col(m) - stats[f"mean_{m}"]) * float(w / stats[f"sd_{m}"]) for m, w in zip(MEASURES, weights) if m in varying]
        return sum(parts, F.lit(0.0))

    return rows.select("player_id", F.col("season").cast("int"),
                       *[score(loadings[:, c]).alias(f"component_{c + 1}") for c in range(count)])


# ---------------------------------------------------------------- entry points over a data folder

def load_cells(spark, data_dir):
    return player_panel_cells(read_table(spark, data_dir, "player_stats"))


def player_panel_cells_job(spark, data_dir):
    return load_cells(spark, data_dir)


def player_efficiency_job(spark, data_dir):
    return player_efficiency(load_cells(spark, data_dir))


def salary_per_game_job(spark, data_dir):
    return salary_per_game(load_cells(spark, data_dir))


def player_top_scorers_job(spark, data_dir):
    return player_top_scorers(player_efficiency(load_cells(spark, data_dir)))


def player_season_components_job(spark, data_dir):
    return player_season_components(player_panel_cells(read_table(spark, data_dir, "player_stats")))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

PLAYER_PANEL_CELLS_SQL = """
SELECT player_id, player, measure, unnest([""" + ", ".join(
    f"{{'season': {y}, 'value': CAST(y{y} AS DOUBLE)}}" for y in SEASONS) + """], recursive := true)
FROM (SELECT DISTINCT ON (player_id, measure) * FROM player_stats)
"""

_WIDE = f"""
SELECT player_id, season,
       max(value) FILTER (WHERE measure = 'Salary') AS sal, max(value) FILTER (WHERE measure = 'Games') AS g,
       max(value) FILTER (WHERE measure = 'FieldGoals') AS fg, max(value) FILTER (WHERE measure = 'FieldGoalAttempts') AS fga,
       max(value) FILTER (WHERE measure = 'Points') AS pts, max(value) FILTER (WHERE measure = 'FreeThrows') AS ft,
       max(value) FILTER (WHERE measure = 'FreeThrowAttempts') AS fta,
       count(*) FILTER (WHERE measure = 'Salary') AS has_sal, count(*) FILTER (WHERE measure = 'Games') AS has_g
FROM ({PLAYER_PANEL_CELLS_SQL}) GROUP BY player_id, season
"""

PLAYER_EFFICIENCY_SQL = f"""
SELECT player_id, season, fg / nullif(g, 0) AS fg_per_game, fga / nullif(g, 0) AS fga_per_game,
       pts / nullif(g, 0) AS points_per_game, fta / nullif(g, 0) AS fta_per_game,
       fg / nullif(fga, 0) AS fg_accuracy, ft / nullif(fta, 0) AS ft_accuracy, pts / nullif(fg, 0) AS points_per_fg,
       (pts - ft) / nullif(fg, 0) AS points_per_fg_no_ft
FROM ({_WIDE})
"""

SALARY_PER_GAME_SQL = f"""
SELECT player_id, season, round_even(sal / nullif(g, 0), 2) AS salary_per_game FROM ({_WIDE})
WHERE has_sal > 0 AND has_g > 0
"""

PLAYER_TOP_SCORERS_SQL = f"""
SELECT season, rank, player_id, points_per_game FROM (
  SELECT season, player_id, points_per_game,
         CAST(row_number() OVER (PARTITION BY season ORDER BY points_per_game DESC, player_id) AS INTEGER) AS rank
  FROM ({PLAYER_EFFICIENCY_SQL}) WHERE points_per_game IS NOT NULL) WHERE rank <= 3
"""
