"""Run-log checks: error rules, step timings and the failure report of each run.

Logs of the refresh print a start and an end line per step, and errors of the database
client, the shell and the file system.  Rules are data; they are applied as one chain of
``rlike`` tests inside generated code, the lowest matching rule winning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydromart.sources.logs import log_lines

# Error rules for refresh and export logs as (rule_id, severity, pattern): unanchored,
# case-sensitive regular-expression searches; '.' stands for any one character.
ERROR_RULES: tuple[tuple[int, str, str], ...] = (
    (1, "error", ".*ORA-"),
    (2, "error", ".*SP2-"),
    (3, "error", ".Warning: Package Body created with compilation errors."),
    (4, "error", ".Usage 1: sqlplus -H | -V"),
    (5, "error", ".sqlplus: error"),
    (6, "error", ".Permission denied"),
)

# A step timing line: 'STEP start time: YYYY-MM-DD HH:MM:SS.ffffff +HH:MM' (or 'end').
STEP_LINE = r"^(.*) (start|end) time: (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}) ([+-])(\d{2}):(\d{2})$"


def _rule_match(line: Column, rules) -> tuple[Column, Column]:
    rule_id, severity = None, None
    for rid, sev, pattern in sorted(rules):
        cond = line.rlike("(?s)" + pattern)
        rule_id = F.when(cond, F.lit(rid)) if rule_id is None else rule_id.when(cond, F.lit(rid))
        severity = F.when(cond, F.lit(sev)) if severity is None else severity.when(cond, F.lit(sev))
    return rule_id, severity


def classify_lines(lines: DataFrame, rules=ERROR_RULES) -> DataFrame:
    """Lines that match a rule, with the lowest matching ``rule_id`` and its severity."""
    rule_id, severity = _rule_match(F.col("line"), rules)
    return (lines.withColumn("rule_id", rule_id.cast("int")).withColumn("severity", severity)
            .where(F.col("rule_id").isNotNull()))


def scan_logs(log_file: DataFrame, rules=ERROR_RULES) -> DataFrame:
    lines = log_lines(log_file, ("log_id", "feed", "log_kind"))
    return classify_lines(lines, rules).select("log_id", "feed", "log_kind", "line_no",
                                               "rule_id", "severity", "line")


def step_events(lines: DataFrame) -> DataFrame:
    """Parsed step lines: ``step``, ``phase`` ('start' or 'end') and the UTC time.

    Lines with an impossible date or time are left out, like lines of other shapes.
    """
    local = F.regexp_extract("line", STEP_LINE, 3).try_cast("timestamp_ntz")
    sign = F.when(F.regexp_extract("line", STEP_LINE, 4) == "-", -1).otherwise(1)
    offset = sign * (F.regexp_extract("line", STEP_LINE, 5).cast("int") * 60
                     + F.regexp_extract("line", STEP_LINE, 6).cast("int"))
    return (lines.where(F.col("line").rlike(STEP_LINE) & local.isNotNull())
            .select("*", F.regexp_extract("line", STEP_LINE, 1).alias("step"),
                    F.regexp_extract("line", STEP_LINE, 2).alias("phase"),
                    F.timestamp_add("MINUTE", -offset, local).alias("at_utc")))


def step_durations(log_file: DataFrame) -> DataFrame:
    runs = log_file.where(F.col("log_kind") == "run")
    ev = step_events(log_lines(runs, ("log_id", "feed")))
    steps = ev.groupBy("log_id", "feed", "step").agg(
        F.min(F.when(F.col("phase") == "start", F.col("at_utc"))).alias("started_at"),
        F.max(F.when(F.col("phase") == "end", F.col("at_utc"))).alias("ended_at"),
    )
    return (steps.where(F.col("started_at").isNotNull())
            .select("log_id", "feed", "step", "started_at", "ended_at",
                    F.timestamp_diff("MICROSECOND", "started_at", "ended_at").alias("elapsed_us")))


def run_failure_report(log_file: DataFrame, rules=ERROR_RULES) -> DataFrame:
    """Per run log: steps started and ended, the failed step and the first error line."""
    runs = log_file.where(F.col("log_kind") == "run")
    lines = log_lines(runs, ("log_id", "feed"))
    steps = step_durations(runs)
    per_log = steps.groupBy("log_id").agg(
        F.count("*").cast("int").alias("steps_started"),
        F.count("ended_at").cast("int").alias("steps_ended"),
        F.max_by(F.when(F.col("ended_at").isNull(), F.col("step")),
                 F.when(F.col("ended_at").isNull(),
                        F.struct("started_at", "step"))).alias("failed_step"),
    )
    errors = classify_lines(lines, rules).groupBy("log_id").agg(
        F.min(F.struct("line_no", "rule_id")).alias("_first"))
    return (
        runs.select("log_id", "feed")
        .join(per_log, "log_id", "left")
        .join(errors, "log_id", "left")
        .select("log_id", "feed",
                F.coalesce("steps_started", F.lit(0)).cast("int").alias("steps_started"),
                F.coalesce("steps_ended", F.lit(0)).cast("int").alias("steps_ended"),
                "failed_step",
                F.col("_first.line_no").alias("first_error_line_no"),
                F.col("_first.rule_id").alias("first_error_rule"),
                (F.col("failed_step").isNull() & F.col("_first").isNull()).alias("finished"))
    )
