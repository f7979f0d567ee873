"""Small hand-built tables for tests (all values are made up for the tests)."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

BUILDINGS = ("pk bigint, B_INST string, B_LOCATION string, B_OWNERSHIP string, B_YEAR string, "
             "B_NAME string, B_NUMBER string, B_SNAME string, B_YEAR_CONS string, "
             "B_YEAR_REM string, B_REPLACE_COST float, B_CONDITION string, B_GROSS float, "
             "B_COST_MYR float, B_RSKNBR string, B_AUX string")
ROOMS = ("pk bigint, R_INST string, R_YEAR string, R_BUILD_NUMBER string, R_NUMBER string, "
         "R_SUFFIX string, R_GROUP1 string, R_USE_CATEGORY string, R_USE_CODE string, "
         "R_NAME string, R_STATIONS bigint, R_AREA bigint, R_DISAB_ACC string, "
         "R_PRORATION string, R_PRORATED_AREA bigint, R_UPDATE_DATE string")
SUBMISSIONS = ("event_id bigint, pk bigint, batch_id bigint, inst_id string, file_type string, "
               "file_path string, uploaded_at timestamp, received_at timestamp")


def building(pk, inst="11", loc="BC", own="O", year="2024", name="Hall", number="1",
             sname="HL", cons="1990", rem="", cost=1000.0, cond="1", gross=100.0, myr=0.0,
             risk="R1", aux="N"):
    return (pk, inst, loc, own, year, name, number, sname, cons, rem, cost, cond, gross, myr,
            risk, aux)


def room(pk, inst="11", year="2024", bnum="1", rnum="100", area=10, proration="N",
         prorated=0):
    return (pk, inst, year, bnum, rnum, "", "A", "300", "310", "Office", 1, area, "Y",
            proration, prorated, "20240115")


def write_tables(spark: SparkSession, folder: str, source_folder: str, **tables) -> str:
    """Write the given ``name=(rows, schema)`` tables as Parquet under
    ``folder`` and copy every other table from ``source_folder``."""
    os.makedirs(folder, exist_ok=True)
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    for name in ("institutions", "code_lists", "rule_catalog", "column_manifest",
                 "building_registry", "approvals", "courses", "person_records",
                 "landing_files", "submissions", "buildings", "rooms"):
        if name not in tables:
            spark.read.parquet(f"{source_folder}/{name}.parquet").write.mode("overwrite") \
                .parquet(f"{folder}/{name}.parquet")
    return folder
