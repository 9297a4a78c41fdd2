"""How goals changed over time, from the landed documents and the recorded pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rawform.functions.json import parse_json
from rawform.plans.okr_api import keyed_goals
from rawform.plans.okr_tables import GOAL_FIELDS

TRACKED = ("goal_name", "goal_owner", "goal_team_id", "goal_status")


def goal_history(goals_raw: DataFrame, api: DataFrame) -> DataFrame:
    """Every version of each goal's name, owner, team and status with its validity dates:
    ``(goal_id, version, valid_from, valid_to, goal_name, goal_owner, goal_team_id,
    goal_status)``.

    A goal's first state is its landed document, valid since an unknown day (NULL); then
    each pull day adds the day's last record. States without a change join the version
    before them. A value that the typed goals could not hold fails the job.
    """
    fields = [f for f in GOAL_FIELDS if f.column in TRACKED]
    schema = ", ".join(f.leaf() for f in fields)
    order = ["requested_at", "response_id", "person_position", "goal_position"]
    landed = goals_raw.select("goal_id", parse_json(F.col("goal_data"), schema).alias("_doc"))
    pulled = keyed_goals(api).select(
        F.col("key").alias("goal_id"), *order, parse_json(F.col("record"), schema).alias("_doc")
    )
    # One narrow row per goal and day: documents are not shuffled.
    states = (
        landed.unionByName(pulled, allowMissingColumns=True)
        .groupBy("goal_id", F.to_date("requested_at").alias("valid_from"))
        .agg(F.max_by("_doc", F.struct(*order)).alias("_doc"))
        .select("goal_id", "valid_from", *[f.read(F.col("_doc"), "goals") for f in fields])
    )
    in_time = Window.partitionBy("goal_id").orderBy(F.col("valid_from").asc_nulls_first())
    values = F.struct(*TRACKED)
    versions = states.withColumn("_same", values.eqNullSafe(F.lag(values).over(in_time))).where("not _same")
    return versions.select(
        "goal_id",
        F.row_number().over(in_time).alias("version"),
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        *TRACKED,
    )
