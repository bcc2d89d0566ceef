"""Table-driven lifecycle rules, for rule sets too large to hardcode in a job.

Each rule has a ``bucket``, a ``prefix``, an ``action`` (expire or transition) and a minimum age in ``days``. A null
bucket matches all buckets, and a null prefix matches all object names. Identical rules are deduplicated.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import first_match
from lakewright.operators.prefix_join import prefix_join
from lakewright.plans.governance.objects import AS_OF, age_in_days
from lakewright.sources.workspace import materialize

# In order of precedence.
ACTIONS = ("expire", "transition")

_BUCKET_WILDCARD = "*"


def _bucket_scope() -> Column:
    return F.concat(F.lit("/"), "bucket")


def _aggregate_rules_by_prefix(rules: DataFrame) -> DataFrame:
    """Count the distinct rules and find each action's minimum age per ``scope`` and ``prefix``."""
    scope = F.coalesce(_bucket_scope(), F.lit(_BUCKET_WILDCARD))
    prefix = F.coalesce("prefix", F.lit(""))
    distinct_rules_df = rules.select(
        scope.alias("scope"), prefix.alias("prefix"), "action", "days"
    ).distinct()
    is_valid = F.col("action").isin(*ACTIONS) & F.col("days").isNotNull()
    return distinct_rules_df.groupBy("scope", "prefix").agg(
        F.count("*").alias("rules"),
        F.count_if(is_valid).alias("valid_rules"),
        *(
            F.min(F.when(F.col("action") == action, F.col("days"))).alias(
                f"{action}_days"
            )
            for action in ACTIONS
        ),
    )


def evaluate_lifecycle_rules(
    listing: DataFrame,
    rules: DataFrame,
    as_of: datetime = AS_OF,
    cold_class: str = "COLD",
) -> DataFrame:
    """Return each object's ``matching_rules``, ``age_days``, ``action`` and longest due ``rule_prefix``.

    Expiration takes precedence over transition. Directory markers and objects with a null age are kept, and objects
    already in ``cold_class`` are not transitioned. A rule with null days or an unknown action raises ``ValueError``,
    since ignoring it could keep or expire the wrong objects. The query plan does not grow with the number of rules, and
    nothing is deleted.
    """
    prefix_rules_df = materialize(_aggregate_rules_by_prefix(rules))
    count_exprs = F.sum(F.col("rules") - F.col("valid_rules")), F.count_if(
        F.col("scope") == _BUCKET_WILDCARD
    )
    invalid_count, wildcard_count = prefix_rules_df.agg(*count_exprs).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} rules lack days or have an action other than {' or '.join(ACTIONS)}"
        )

    is_file = ~F.col("is_dir").eqNullSafe(True)
    objects_df = listing.select(
        "bucket",
        "object_name",
        age_in_days(as_of).alias("age_days"),
        is_file.alias("may_expire"),
        (is_file & ~F.col("storage_class").eqNullSafe(cold_class)).alias(
            "may_transition"
        ),
        F.explode(
            F.array(
                _bucket_scope(), *([F.lit(_BUCKET_WILDCARD)] if wildcard_count else [])
            )
        ).alias("scope"),
    )

    def max_due_prefix_length(action: str) -> Column:
        is_due = F.col(f"may_{action}") & (F.col("age_days") >= F.col(f"{action}_days"))
        return F.max(F.when(is_due, F.length("prefix"))).alias(action)

    return (
        prefix_join(objects_df, "object_name", prefix_rules_df, "prefix", ["scope"])
        .groupBy("bucket", "object_name", "age_days")
        .agg(
            F.coalesce(F.sum("rules"), F.lit(0)).alias("matching_rules"),
            *map(max_due_prefix_length, ACTIONS),
        )
        .withColumn(
            "action",
            first_match(
                [(F.col(action).isNotNull(), action) for action in ACTIONS], "keep"
            ),
        )
        .withColumn("rule_prefix", F.left("object_name", F.coalesce(*ACTIONS)))
        .select(
            "bucket",
            "object_name",
            "matching_rules",
            "age_days",
            "action",
            "rule_prefix",
        )
    )
