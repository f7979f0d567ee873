"""Rules that compare a building with the rooms uploaded in the same batch."""

from __future__ import annotations

import datetime as dt

from _tables import BUILDINGS, ROOMS, SUBMISSIONS, building, room, write_tables

from sieve.plans import buildings as B
from sieve.sources.tables import Tables

T0 = dt.datetime(2024, 8, 1)


def _subs(*pairs):
    return [(i, pk, batch, "11", kind, f"{kind}/11/2024/08/01/{pk}/f", T0, T0)
            for i, (pk, batch, kind) in enumerate(pairs)]


def test_gross_area_below_room_total(spark, data_dir, scratch_dir):
    # Gross area 1; ten unprorated rooms of area 2 and ten prorated rooms of
    # prorated area 1 give totals 30, 10 and 20.
    rooms = [room(2, rnum=str(i), area=2, proration="N") for i in range(10)]
    rooms += [room(2, rnum=str(10 + i), area=99, proration="Y", prorated=1) for i in range(10)]
    root = write_tables(
        spark, scratch_dir, f"{data_dir}/sf0.001",
        buildings=([building(1, gross=1.0)], BUILDINGS),
        rooms=(rooms, ROOMS),
        submissions=(_subs((1, 7, "buildings"), (2, 7, "rooms")), SUBMISSIONS),
    )
    got = B.rule_frame(Tables(spark, root), "b12c").collect()
    assert [(r.B_Gross_Area, r.Sum_Rooms_Area, r.Sum_Prorated_Area, r.Sum_NonPro_Area)
            for r in got] == [(1.0, 30.0, 10.0, 20.0)]


def test_rooms_without_numbers_do_not_count(spark, data_dir, scratch_dir):
    # Building 1 has only blank-numbered rooms (flagged); building 2 has a
    # blank-numbered and a numbered room (not flagged); building 3 sits in a
    # batch without a rooms file (flagged); a room of another batch does not
    # count for building 4 (flagged).
    root = write_tables(
        spark, scratch_dir, f"{data_dir}/sf0.001",
        buildings=([building(1, number="1"), building(1, number="2"), building(3, number="3"),
                    building(1, number="4")], BUILDINGS),
        rooms=([room(2, bnum="1", rnum=""), room(2, bnum="1", rnum="  "),
                room(2, bnum="2", rnum=""), room(2, bnum="2", rnum="7"),
                room(4, bnum="4", rnum="9")], ROOMS),
        submissions=(_subs((1, 7, "buildings"), (2, 7, "rooms"), (3, 8, "buildings"),
                           (4, 9, "rooms")), SUBMISSIONS),
    )
    got = sorted((r.pk, r.B_NUMBER) for r in B.rule_frame(Tables(spark, root), "b99b").collect())
    assert got == [(1, "1"), (1, "4"), (3, "3")]


def test_clean_submission_has_no_findings(spark, data_dir, scratch_dir):
    source = Tables(spark, f"{data_dir}/sf0.001")

    def first_code(lookup):
        return sorted(r.value for r in B.lookup_domain(source, lookup).collect())[0]

    inst, loc = first_code("institution"), first_code("building_location")
    own_codes = {r.value for r in B.lookup_domain(source, "building_ownership").collect()}
    assert "O" in own_codes
    cond = first_code("building_condition")
    root = write_tables(
        spark, scratch_dir, f"{data_dir}/sf0.001",
        buildings=([building(1, inst=inst, loc=loc, own="O", cond=cond, gross=100.0)], BUILDINGS),
        rooms=([room(2, inst=inst, area=10)], ROOMS),
        submissions=(_subs((1, 7, "buildings"), (2, 7, "rooms")), SUBMISSIONS),
    )
    assert B.building_findings(Tables(spark, root)).count() == 0
