"""Every job by name, for the command line.  Each takes a session and the
folder holding the tables and returns a DataFrame."""

from __future__ import annotations

from sieve.plans import (
    buildings,
    courses,
    history,
    intake,
    landing,
    nightly,
    packs,
    person_index,
    persons,
    production,
    reports,
    rooms,
    rule_packs,
    schedule,
)
from sieve.streaming import arrival, decisions, siblings, uploads

QUERIES = {
    "intake_landing_files": intake.intake_landing_files,
    "missing_sibling_stream": siblings.missing_sibling_stream,
    "nightly_validation": nightly.nightly_validation,
    "person_merge_log": person_index.person_merge_log,
    "production_history": history.production_history,
    "resubmission_findings": reports.resubmission_findings,
    "unusable_rule_report": rule_packs.unusable_rule_report,
    "validate_building_batch": buildings.validate_building_batch,
    "rule_b01a": buildings.rule_b01a,
    "rule_b02a": buildings.rule_b02a,
    "rule_b02b": buildings.rule_b02b,
    "rule_b03a": buildings.rule_b03a,
    "rule_b03b": buildings.rule_b03b,
    "rule_b03c": buildings.rule_b03c,
    "rule_b03d": buildings.rule_b03d,
    "rule_b04a": buildings.rule_b04a,
    "rule_b04b": buildings.rule_b04b,
    "rule_b05a": buildings.rule_b05a,
    "rule_b06a": buildings.rule_b06a,
    "rule_b06b": buildings.rule_b06b,
    "rule_b07a": buildings.rule_b07a,
    "rule_b08a": buildings.rule_b08a,
    "rule_b08b": buildings.rule_b08b,
    "rule_b10a": buildings.rule_b10a,
    "rule_b11a": buildings.rule_b11a,
    "rule_b11b": buildings.rule_b11b,
    "rule_b11c": buildings.rule_b11c,
    "rule_b12a": buildings.rule_b12a,
    "rule_b12b": buildings.rule_b12b,
    "rule_b12c": buildings.rule_b12c,
    "rule_b14a": buildings.rule_b14a,
    "rule_b14b": buildings.rule_b14b,
    "rule_b15a": buildings.rule_b15a,
    "rule_b15b": buildings.rule_b15b,
    "rule_b15c": buildings.rule_b15c,
    "rule_b99a": buildings.rule_b99a,
    "rule_b99b": buildings.rule_b99b,
    "check_missing": courses.courses_missing_instructor,
    "check_missing_any": courses.courses_incomplete_first_meeting,
    "check_invalid": courses.courses_invalid_delivery_method,
    "check_where": courses.courses_credit_range_inverted,
    "check_duplicates": courses.duplicate_course_sections,
    "trim_strings": courses.trim_course_strings,
    "course_code_checks": courses.course_code_checks,
    "direct_ingest_courses": courses.direct_ingest_courses,
    "conform_to_sink_report": courses.conform_to_sink_report,
    "approx_distinct_profile": courses.approx_distinct_profile,
    "check_duplicate_keys": rooms.duplicate_room_keys,
    "count_by": rooms.rooms_per_use_category,
    "room_use_invalid": rooms.room_use_invalid,
    "room_totals_by_building": rooms.room_totals_by_building,
    "orphan_rooms": rooms.orphan_rooms,
    "room_area_quantiles": rooms.room_area_quantiles,
    "lookup_presets": production.lookup_domains,
    "reference_lookup_presets": production.reference_lookup_presets,
    "scoped_domain": production.scoped_domain,
    "check_against_production_new": production.buildings_new_to_production,
    "check_against_production_existing": production.buildings_already_in_production,
    "promote_approved": production.promote_approved,
    "production_upsert": production.production_upsert,
    "promotion_audit": production.promotion_audit,
    "space_inventory_summary": production.space_inventory_summary,
    "rule_catalog_clean": reports.rule_catalog_clean,
    "severity_report": reports.severity_report,
    "submission_scorecard": reports.submission_scorecard,
    "findings_by_institution": reports.findings_by_institution,
    "findings_messages": reports.findings_messages,
    "submission_status_board": reports.submission_status_board,
    "route_person_records": persons.route_person_records,
    "person_di_split": persons.person_di_split,
    "person_match": persons.person_match,
    "create_and_match_persons": persons.create_and_match_persons,
    "landing_profile": landing.landing_profile,
    "load_landing_buildings": landing.load_landing_buildings,
    "load_landing_rooms": landing.load_landing_rooms,
    "archive_raw_files": landing.archive_raw_files,
    "check_schema": landing.check_schema,
    "validate_room_batch": rule_packs.validate_room_batch,
    "validate_course_batch": rule_packs.validate_course_batch,
    "room_rule_codes": rule_packs.room_rule_codes,
    "course_rule_codes": rule_packs.course_rule_codes,
    "room_plausibility": packs.room_plausibility,
    "course_plausibility": packs.course_plausibility,
    "rooms_over_capacity": schedule.rooms_over_capacity,
    "room_utilization": schedule.room_utilization,
    "column_profile": packs.column_profile,
    "ingest_on_arrival": arrival.ingest_on_arrival,
    "daily_uploads_stream": uploads.daily_uploads_stream,
    "latest_decision_stream": decisions.latest_decision_stream,
}
