"""Classify user agents into detailed device, OS and browser families using ordered regex rules.

The rules are too expensive to evaluate on every row, and user agents are highly repetitive, so
they run once per distinct user agent inside the JVM and the labels are joined back.
"""

import json
import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, col, expr, get, lit, min_by

from cartlens.cleaning.agent_rules import BUILT_IN_RULES, AgentRule
from cartlens.functions.text import strip
from cartlens.operators.joins import lookup_join
from cartlens.operators.sizing import spread
from cartlens.schemas import AGENT_RULE_SCHEMA
from cartlens.sources import filesystem
from cartlens.sources.workspace import materialize

log = logging.getLogger(__name__)

UNKNOWN_FAMILY = "Other"
# Capped because rules are inlined in the query plan. Public rule bases have 1,000-2,000 rules.
MAX_RULES = 20_000

# Maps each output column to its section and label replacement key in a ua-parser rule file.
_UA_PARSER_SECTIONS = {
    "device_family": ("device_parsers", "device_replacement"),
    "os_family": ("os_parsers", "os_replacement"),
    "browser_family": ("user_agent_parsers", "family_replacement"),
}

RuleBase = Mapping[str, Sequence[AgentRule]]


def rules_from_ua_parser(document: Mapping[str, list[dict[str, str]]]) -> RuleBase:
    """Build a rule base from the ua-parser project's parsed ``regexes.yaml``."""

    def parse_rule(entry: dict[str, str], label_key: str) -> AgentRule:
        flags = "(?i)" if entry.get("regex_flag") == "i" else ""
        return AgentRule(flags + entry["regex"], entry.get(label_key, "$1"))

    return {
        name: [parse_rule(entry, label_key) for entry in document[section]]
        for name, (section, label_key) in _UA_PARSER_SECTIONS.items()
    }


def rules_from_table(rules: DataFrame) -> RuleBase:
    """Build a rule base from a table of ``position``, ``kind``, ``pattern`` and ``label``.

    Kinds other than ``device``, ``os`` and ``browser`` are ignored. Null labels default to ``$1``.
    Rules are deduplicated by kind and pattern, since only the first occurrence can ever match.
    """
    kind_to_column = {
        name.removesuffix("_family"): name for name in _UA_PARSER_SECTIONS
    }
    unique_rules = (
        rules.filter(col("kind").isin(*kind_to_column))
        .groupBy("kind", "pattern")
        .agg(
            F.min("position").alias("position"),
            min_by("label", "position").alias("label"),
        )
        .limit(MAX_RULES + 1)
        .collect()
    )
    if len(unique_rules) > MAX_RULES:
        raise ValueError(f"A rule base may have at most {MAX_RULES} different rules")
    rule_base: dict[str, list[AgentRule]] = {
        name: [] for name in kind_to_column.values()
    }
    for kind, pattern, _, label in sorted(unique_rules, key=lambda rule: rule.position):
        rule_base[kind_to_column[kind]].append(
            AgentRule(pattern, "$1" if label is None else label)
        )
    return rule_base


def read_rule_base(spark: SparkSession, path: str) -> RuleBase:
    """Read rules from a ``.json`` file in ua-parser format, or otherwise from a Parquet table."""
    if path.endswith(".json"):
        return rules_from_ua_parser(json.loads(filesystem.read_text(spark, path)))
    return rules_from_table(spark.read.schema(AGENT_RULE_SCHEMA).parquet(path))


def with_agent_families(
    df: DataFrame, rule_base: RuleBase = BUILT_IN_RULES
) -> DataFrame:
    """Add one column per ``rule_base`` entry, containing the label of the first matching rule.

    Defaults to ``Other`` if no rule matches or the label is empty. Invalid patterns are logged
    and skipped, and references to missing capture groups resolve to an empty string.
    """
    spark = df.sparkSession
    family_exprs = {name: _family(spark, rules) for name, rules in rule_base.items()}
    agents = spread(df.select("user_agent").distinct())
    agents = agents.withColumn("text", strip(col("user_agent")))
    labelled = agents.withColumns(family_exprs).drop("text")
    return lookup_join(df, materialize(labelled, "agent-families"), ["user_agent"])


def _family(spark: SparkSession, rules: Sequence[AgentRule]) -> Column:
    """Build an expression that maps the ``text`` column to its family label.

    A single SQL expression sends all rules to the JVM in one call. Wrapping it in a lambda forces
    interpreted evaluation: generated code would be too large to compile and no faster.
    """
    cases = []
    compile_pattern = spark._jvm.java.util.regex.Pattern.compile
    for pattern, label in rules:
        try:
            group_count = compile_pattern(pattern).matcher("").groupCount()
        except IllegalArgumentException:
            log.warning(
                "Skipping a user-agent rule whose pattern is not valid: %s", pattern
            )
            continue
        label_parts = [
            (
                f"regexp_extract(agent, {_sql_string_literal(pattern)}, {token})"
                if index % 2
                else _sql_string_literal(token)
            )
            for index, token in enumerate(re.split(r"\$([1-9])", label))
            if index % 2 == 0 or int(token) <= group_count
        ]
        cases.append(
            f"WHEN agent RLIKE {_sql_string_literal(pattern)} THEN concat({', '.join(label_parts)})"
        )
    if not cases:
        return lit(UNKNOWN_FAMILY)
    label_array = expr(
        f"transform(array(text), agent -> trim(CASE {' '.join(cases)} END))"
    )
    return coalesce(get(array_remove(label_array, ""), 0), lit(UNKNOWN_FAMILY))


def _sql_string_literal(text: str) -> str:
    """Return a hex-encoded SQL string literal that needs no escaping under any parser settings."""
    return f"string(X'{text.encode().hex()}')"
