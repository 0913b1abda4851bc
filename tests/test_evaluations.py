"""Payload profiles, model comparisons and exports on small rows with hand-worked answers."""

from __future__ import annotations

import json

import numpy as np
import pytest

from strata.plans import events, players, profiles


def test_payloads_are_read_strictly(spark):
    # Payloads made up for this test, some of them malformed on purpose.
    texts = ['{"a": 1, "b": "2"}', '{"a": null}', '{"a": 1, "a": 3}', "{'a': 1}", '{"a": 1} x', "[1]", '{"a": NaN}', "", None, "{}"]
    rows = spark.createDataFrame([(i, "click", t) for i, t in enumerate(texts)], "event_id long, event_type string, props string")
    got = {r["property"]: tuple(r)[2:] for r in events.event_payload_profile(rows).collect()}
    assert got == {"a": (3, 0.75, 2, 1.0, 2.0, 3.0), "b": (1, 0.25, 0, None, None, None)}
    assert {r["event_id"] for r in events.malformed_events(rows).collect()} == {3, 4, 5, 6, 7, 8}


def test_components_are_centred_and_uncorrelated(spark, odd_dir):
    scores = np.array([tuple(r)[2:] for r in players.player_season_components_job(spark, odd_dir).collect()])
    spread = np.cov(scores.T)
    assert np.allclose(scores.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(spread, np.diag(np.diag(spread)), atol=1e-9)
    assert (np.diff(np.diag(spread)) <= 1e-9).all()


def test_student_documents_keep_their_values(spark, odd_dir, tmp_folder):
    students = profiles.load_students(spark, odd_dir)
    got = {r["student_id"]: json.loads(r["document"]) for r in profiles.publish_student_documents(students, tmp_folder).collect()}
    assert len(got) == students.count()
    for r in students.select("student_id", "firstname", "credits").collect():
        assert (got[r["student_id"]]["firstname"], got[r["student_id"]]["credits"]) == (r["firstname"], r["credits"])
