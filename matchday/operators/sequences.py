"""Order-dependent views of a team's matches: form, runs, running tables, movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.league_tables import DRAW, LOSS, WIN, team_matches
from matchday.storage import checkpoint_dir, stored


def team_form(curated: DataFrame, last: int = 5) -> DataFrame:
    """Per (Match_ID, side): the team's results (W, D, L) in up to ``last`` earlier
    matches, oldest first, and how many matches it played before. A team's matches run
    across divisions in order of match date then Match_ID.

    The work is partitioned by (team, calendar month of the match), not by team alone, so
    a block holds a few matches however long a club's history is. Each month carries in what
    it needs from the months before it through a small table of blocks: the number of earlier
    matches and the results of the last ``last`` of them.
    """
    # The team rows feed both the per-match windows and the per-block carry table;
    # storing them computes the curated matches once.
    rows = stored(team_matches(curated).select(
        "Match_ID", "side", "Team", "match_date", "result",
        F.trunc("match_date", "month").alias("_blk"),
    ), "team-matches")
    block = ["Team", "_blk"]
    in_block = Window.partitionBy(*block).orderBy("match_date", "Match_ID")
    ranked = rows.select(
        "*",
        F.row_number().over(in_block).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy(*block)).alias("_n"),
        F.array_join(F.collect_list("result").over(in_block.rowsBetween(-last, -1)), "").alias("_inside"),
    )
    # The last results of each block (at most ``last`` rows per block reach the collect).
    tails = (
        ranked.where(F.col("_pos") > F.col("_n") - last)
        .groupBy(*block)
        .agg(
            F.max("_n").alias("_n"),
            F.array_join(
                F.transform(F.sort_array(F.collect_list(F.struct("_pos", "result"))), lambda x: x["result"]),
                "",
            ).alias("_tail"),
        )
    )
    by_month = Window.partitionBy("Team").orderBy("_blk")
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    # Every block has a match, so as many blocks hold all results that can count.
    nearest = by_month.rowsBetween(-last, -1)
    carry = tails.select(
        *block,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.array_join(F.collect_list("_tail").over(nearest), "").alias("_carried"),
    )
    joined = ranked.join(carry, block)
    form = F.expr(f"right(concat(_carried, _inside), {last})")
    return joined.select(
        "Match_ID", "side", F.col("Team").alias("team"), form.alias("form"),
        (F.col("_before") + F.col("_pos") - 1).cast("bigint").alias("matches_before"),
    )


def unbeaten_runs(curated: DataFrame) -> DataFrame:
    """Per (Div, Season, Team): the longest streak of consecutive matches without defeat
    (by match date, then Match_ID) and the date it started; 0 and null if every match
    was lost. On equal lengths the earliest streak wins.

    Matches are ordered within a team's day only. Each day becomes one row with the streaks
    at its start and end and its longest one, so that a season's window holds a row a day.
    """
    keys = ["Div", "Season", "Team"]
    day = [*keys, "match_date"]
    lost = (F.col("result") == LOSS).cast("int")
    within = Window.partitionBy(*day).orderBy("Match_ID").rowsBetween(Window.unboundedPreceding, 0)
    matches = team_matches(curated).select(*day, "Match_ID", F.coalesce(lost, F.lit(0)).alias("_lost"))
    streaks = matches.withColumn("_losses", F.sum("_lost").over(within)).groupBy(*day, "_losses").agg(
        F.count_if(F.col("_lost") == 0).alias("_len"))
    days = streaks.groupBy(*day).agg(
        F.max("_losses").alias("_losses"),
        F.coalesce(F.max(F.when(F.col("_losses") == 0, F.col("_len"))), F.lit(0)).alias("_head"),
        F.max_by("_len", "_losses").alias("_tail"),
        F.max("_len").alias("_longest"),
    )
    # A streak that crosses days has the number of days with a defeat before it in common.
    defeated = (F.col("_losses") > 0).cast("int")
    upto = Window.partitionBy(*keys).orderBy("match_date").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("_run", F.sum(defeated).over(upto))

    def piece(run: F.Column, length: str, whole: F.Column) -> F.Column:
        return F.struct(run.alias("_run"), F.col(length).alias("_len"), whole.alias("_longest"), F.col("match_date"))

    end = piece(F.col("_run"), "_tail", F.col("_longest"))
    start = piece(F.col("_run") - 1, "_head", F.lit(0).cast("long"))
    pieces = days.select(*keys, F.inline(F.when(F.col("_losses") > 0, F.array(start, end)).otherwise(F.array(end))))

    def streak(length: F.Column, first: F.Column) -> F.Column:
        return F.struct(length.alias("len"), (-F.unix_date(first)).alias("earliest"))

    started = F.min(F.when(F.col("_len") > 0, F.col("match_date")))
    runs = pieces.groupBy(*keys, "_run").agg(
        F.greatest(streak(F.sum("_len"), started), F.max(streak(F.col("_longest"), F.col("match_date")))).alias("_best"))
    best = runs.groupBy(*keys).agg(F.max("_best").alias("_best"))
    length = F.col("_best.len")
    return best.select(
        *keys, length.cast("int").alias("longest_unbeaten"),
        F.when(length > 0, F.date_from_unix_date(-F.col("_best.earliest"))).alias("run_start"),
    )


def standings_by_date(curated: DataFrame) -> DataFrame:
    """Running table: per (Div, Season, Team, match_date) played, wins, draws, losses,
    goals for and against and points (3 per win, 1 per draw), cumulative to that day."""
    keys = ["Div", "Season", "Team"]
    daily = team_matches(curated).groupBy(*keys, "match_date").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("result") == WIN).alias("wins"),
        F.count_if(F.col("result") == DRAW).alias("draws"),
        F.count_if(F.col("result") == LOSS).alias("losses"),
        F.sum("scored").cast("bigint").alias("goals_for"),
        F.sum("against").cast("bigint").alias("goals_against"),
    )
    upto = (
        Window.partitionBy(*keys).orderBy("match_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    measures = ["played", "wins", "draws", "losses", "goals_for", "goals_against"]
    out = daily.select(*keys, "match_date", *[F.sum(m).over(upto).alias(m) for m in measures])
    return out.withColumn("points", F.col("wins") * 3 + F.col("draws"))


def division_moves(curated: DataFrame, divisions: DataFrame) -> DataFrame:
    """Teams arriving in or leaving each division between consecutive seasons.

    For a division with matches in both S-1 and S: a team in S but not S-1 arrived, a
    team in S-1 but not S left (reported under S). other_div is where the team played
    in the other season (S-1 for arrivals, S for departures), the top tier first, then
    the smallest code; null if it played nowhere.
    """
    # Team presence is read by six joins below; checkpointing it (one row per team and
    # division season) computes the curated matches once.
    checkpoint_dir(curated.sparkSession)
    present = team_matches(curated).select("Div", "Season", "Team").distinct().checkpoint()
    div_seasons = present.select("Div", "Season").distinct()
    tiers = divisions.select("Div", "tier")
    best_div = (
        present.join(tiers, "Div", "left")
        .groupBy("Team", "Season")
        .agg(F.min(F.struct(F.col("tier"), F.col("Div"))).alias("_b"))
        .select("Team", F.col("Season").alias("_at"), F.col("_b.Div").alias("other_div"))
    )
    both = div_seasons.select(
        "Div", F.col("Season").alias("_s"), (F.col("Season") - 1).alias("_prev")
    ).join(
        div_seasons.select(F.col("Div").alias("_d"), F.col("Season").alias("_p")),
        (F.col("Div") == F.col("_d")) & (F.col("_prev") == F.col("_p")),
        "left_semi",
    )
    # Arrivals: in (Div, S), not in (Div, S-1).
    cur = present.join(
        both, (present["Div"] == both["Div"]) & (present["Season"] == both["_s"]), "left_semi"
    )
    prev_keys = present.select(
        F.col("Div").alias("_d"), (F.col("Season") + 1).alias("_s1"), F.col("Team").alias("_t")
    )
    arrived = cur.join(
        prev_keys,
        (cur["Div"] == prev_keys["_d"]) & (cur["Season"] == prev_keys["_s1"])
        & (cur["Team"] == prev_keys["_t"]),
        "left_anti",
    ).select("Div", "Season", "Team", F.lit("arrived").alias("movement"),
             (F.col("Season") - 1).alias("_look"))
    # Departures: in (Div, S-1), not in (Div, S).
    prev = present.join(
        both, (present["Div"] == both["Div"]) & (present["Season"] == both["_prev"]), "left_semi"
    ).select("Div", (F.col("Season") + 1).alias("Season"), "Team")
    cur_keys = present.select(
        F.col("Div").alias("_d"), F.col("Season").alias("_s1"), F.col("Team").alias("_t")
    )
    left = prev.join(
        cur_keys,
        (prev["Div"] == cur_keys["_d"]) & (prev["Season"] == cur_keys["_s1"])
        & (prev["Team"] == cur_keys["_t"]),
        "left_anti",
    ).select("Div", "Season", "Team", F.lit("left").alias("movement"),
             F.col("Season").alias("_look"))
    moves = arrived.unionByName(left)
    return moves.join(
        best_div,
        (moves["Team"] == best_div["Team"]) & (moves["_look"] == best_div["_at"]),
        "left",
    ).select(moves["Div"], moves["Season"], moves["Team"], "movement", "other_div")
