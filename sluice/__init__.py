"""sluice: incremental, rule-checked table jobs on Spark.

Ingest files into append-only tables, check rows against named rules that
warn, drop, fail or quarantine, apply change feeds as SCD type 1 and 2
targets, materialize summaries and report from a pipeline event log.
"""
from .operators.quality import ExpectationFailed, Rule, expect, quarantine, rule_metrics

__all__ = ["ExpectationFailed", "Rule", "expect", "quarantine", "rule_metrics"]
