"""Parsing and cleaning rules on small invented rows, including junk values."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.functions.parsing import parse_ddmmyyyy, parse_decimal, parse_dmy, parse_mdy
from strata.plans.quakes import clean_quakes, quake_yearly_stats
from strata.plans.roster import ROSTER_COLUMNS, clean_roster


def test_decimal_parsing_rejects_junk(spark):
    rows = [("5.5",), (" 6.1 ",), ("\t7\n",), ("-3",), ("+2.5e1",), ("1E-2",), ("n/a",), ("5.5M",),
            (" 6,1",), ("",), (None,), (".5",), ("5.",), ("--",), ("NaN",), ("Infinity",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_decimal("s")).collect()]
    assert got == [5.5, 6.1, 7.0, -3.0, 25.0, 0.01, None, None, None, None, None, None, None, None, None, None]


def test_strict_dates(spark):
    rows = [("05/11/1998",), ("31/02/2000",), ("1/2/1965",), ("1965-02-01T00:00:00.000Z",), ("unknown",),
            ("29/02/1988",), ("29/02/1900",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(
        F.date_format(parse_ddmmyyyy("s"), "yyyy-MM-dd")).collect()]
    assert got == ["1998-11-05", None, None, None, None, "1988-02-29", None, None]
    mdy = spark.createDataFrame([("9/21/1998",), ("21/9/1998",), ("2/30/2001",), ("12/3/98",)], "s string")
    assert [r[0] for r in mdy.select(F.date_format(parse_mdy("s"), "dd/MM/yyyy")).collect()] == [
        "21/09/1998", None, None, None]
    dmy = spark.createDataFrame([("26/4/2018",), ("4/26/2018",)], "s string")
    assert [r[0] for r in dmy.select(F.date_format(parse_dmy("s"), "dd/MM/yyyy")).collect()] == ["26/04/2018", None]


def _feed_row(**kv):
    cols = ["date", "time", "latitude", "longitude", "type", "depth", "depth_error", "depth_seismic_stations",
            "magnitude", "magnitude_type", "magnitude_error", "magnitude_seismic_stations", "azimuthal_gap",
            "horizontal_distance", "horizontal_error", "root_mean_square", "id", "source", "location_source",
            "magnitude_source", "status"]
    return tuple(kv.get(c) for c in cols), ", ".join(f"{c} string" for c in cols)


def test_clean_quakes_keeps_every_row_and_year_rules(spark):
    raws = [_feed_row(date="02/01/1965", magnitude="6.0", id="a"),
            _feed_row(date="1/2/1965", magnitude="5.5M", id="b"),
            _feed_row(date="02/01/1965", magnitude=None, id="c"),
            _feed_row(date=None, magnitude="7.1", id="d"),
            _feed_row(date="02/01/1965", magnitude="6.0", id="a")]
    schema = raws[0][1]
    feed = spark.createDataFrame([r for r, _ in raws], schema)
    clean = clean_quakes(feed)
    assert clean.count() == 5
    assert clean.columns == ["date", "latitude", "longitude", "type", "depth", "magnitude", "magnitude_type", "id", "year"]
    stats = {r.year: r for r in quake_yearly_stats(clean).collect()}
    assert set(stats) == {1965}
    assert stats[1965].counts == 3 and stats[1965].avg_magnitude == 6.0 and stats[1965].max_magnitude == 6.0


def test_clean_roster_rules(spark):
    base = dict(zip(ROSTER_COLUMNS, ["Doe", "Jo", "F", "9/21/1998", "FR", "FR", "NORTHGATE", "BRV", "2",
                                     "26/4/2018", "x", "Stage", "300", "stope", "Stage", "2/28/2022", "douze", "Acme"]))
    incomplete = dict(base, entreprise=None)
    df = spark.createDataFrame([tuple(base[c] for c in ROSTER_COLUMNS), tuple(incomplete[c] for c in ROSTER_COLUMNS)],
                               ", ".join(f"{c} string" for c in ROSTER_COLUMNS))
    rows = clean_roster(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.birthdate, r.date_admission, r.debut_contrat) == ("21/09/1998", "26/04/2018", "28/02/2022")
    assert (r.campus, r.etude, r.diplome, r.ects, r.duree_contrat, r.annee_en_cours) == (
        "BRENVAL", "stop", "VRAI", 300.0, None, 2.0)
