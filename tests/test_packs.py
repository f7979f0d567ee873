"""Room and course packs agree with the standalone checks they share."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from sieve.plans import courses, packs, rooms
from sieve.sources.tables import Tables


def _codes(rows, code):
    return Counter(r.pk for r in rows if r.code == code)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_course_pack_matches_checks(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    found = packs.course_findings(Tables(spark, root)).collect()
    assert _codes(found, "course_duplicate_section") == Counter(
        r.pk for r in courses.duplicate_course_sections(spark, root).collect())
    assert _codes(found, "course_credit_inverted") == Counter(
        r.pk for r in courses.courses_credit_range_inverted(spark, root).collect())
    assert _codes(found, "course_missing_instructor") == Counter(
        r.pk for r in courses.courses_missing_instructor(spark, root).collect())
    assert _codes(found, "course_incomplete_meeting") == Counter(
        r.pk for r in courses.courses_incomplete_first_meeting(spark, root).collect())
    invalid = Counter((r.pk, r.code.removeprefix("course_invalid_"), json.loads(r.record)["value"])
                      for r in found if r.code.startswith("course_invalid_"))
    want = Counter((r.pk, r.field.lower(), r.value)
                   for r in courses.course_code_checks(spark, root).collect())
    assert invalid == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_room_pack_matches_checks(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    found = packs.room_findings(Tables(spark, root)).collect()
    assert _codes(found, "room_orphan") == Counter(
        r.pk for r in rooms.orphan_rooms(spark, root).collect())
    assert _codes(found, "room_duplicate_key") == Counter(
        r.pk for r in rooms.duplicate_room_keys(spark, root).collect())
    assert _codes(found, "room_invalid_use_code") == Counter(
        r.pk for r in rooms.room_use_invalid(spark, root).collect())
