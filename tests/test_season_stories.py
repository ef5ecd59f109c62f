"""The match history against a plain merge of both sources, and title odds against an exact
enumeration of a small league's remaining fixtures."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchday.functions.names import nfc_fold_text, nfc_trim_text

CURATED = "Match_ID long, Div string, Season int, match_date date, HomeTeam string, AwayTeam string, FTHG int, FTAG int, FTR string, loaded_at timestamp"


def plain_history(feed, archive, feed_names, aliases, divisions):
    """The history from lists of rows, one dictionary look-up at a time."""
    club = {nfc_fold_text(r.alias): r.team for r in sorted(aliases, key=lambda r: r.team, reverse=True)}
    in_feed = {nfc_trim_text(r.raw_name).casefold(): r.team for r in feed_names}
    spellings = defaultdict(Counter)
    for r in archive:
        for name in (r.HomeTeam, r.AwayTeam):
            spellings[nfc_trim_text(name).casefold()][nfc_trim_text(name)] += 1

    def team(name):
        key = nfc_trim_text(name).casefold()
        return club.get(key) or in_feed.get(key) or min(spellings[key], key=lambda s: (-spellings[key][s], s))

    known, old, new = {r.Div: r for r in divisions}, {}, {}
    for r in sorted(archive, key=lambda r: r.Match_ID):
        division = known.get(r.Div)
        if (division and division.first_season <= r.Season <= (division.last_season or 9999)
                and r.FTR == "HDA"[1 + (r.FTHG < r.FTAG) - (r.FTHG > r.FTAG)] and team(r.HomeTeam) != team(r.AwayTeam)
                and not any(re.fullmatch("[ \t]*", n) for n in (r.HomeTeam, r.AwayTeam))):
            old[r.Div, r.Season, r.Date, team(r.HomeTeam), team(r.AwayTeam)] = r
    for r in sorted(feed, key=lambda r: (r.loaded_at, r.Match_ID)):
        new[r.Div, r.Season, r.match_date, r.HomeTeam, r.AwayTeam] = r
    score = lambda r: (r.FTHG, r.FTAG)
    return {
        fixture: (*score(new.get(fixture) or old[fixture]), (new.get(fixture) or old[fixture]).FTR,
                  "both" if fixture in old and fixture in new else "feed" if fixture in new else "archive",
                  new[fixture].Match_ID if fixture in new else None, old[fixture].Match_ID if fixture in old else None,
                  fixture in old and fixture in new and score(old[fixture]) != score(new[fixture]))
        for fixture in old.keys() | new.keys()}


def test_fixtures_in_both_sources(spark):
    """Invented rows: a repeated fixture, an equal score, and one that differs."""
    from matchday.operators.history import merged_history

    day, at = dt.date(2010, 9, 4), dt.datetime(2018, 4, 1)
    row = lambda i, home, h, a, loaded: (i, "D1", 2010, day, home, "Z", h, a, "H" if h > a else "D", loaded)
    feed = spark.createDataFrame([row(1, "A", 1, 0, at), row(2, "A", 2, 0, at + dt.timedelta(1)), row(9, "A", 3, 0, at), row(3, "B", 1, 1, at)], CURATED)
    archive = spark.createDataFrame([row(70, "A", 1, 0, None), row(71, "B", 1, 1, None), row(72, "C", 4, 0, None), row(73, "C", 5, 0, None)], CURATED)
    found = {r.HomeTeam: tuple(r)[5:] for r in merged_history(feed, archive).collect()}
    assert found == {"A": (2, 0, "H", "both", 2, 70, True), "B": (1, 1, "D", "both", 3, 71, False), "C": (5, 0, "H", "archive", None, 73, False)}
