"""Lead mart analyses: alternative rate definitions, subtotals, conversion curves and rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadweave.functions.dates import month_start
from leadweave.functions.numbers import coalesce_zero
from leadweave.functions.text import label_or_unknown
from leadweave.models.marts import COHORT, COHORT_COUNTS, cohort_aggregates, with_cohort
from leadweave.operators.asof import running_daily_window
from leadweave.operators.rows import top_per_key

_SUBTOTAL_FLAGS = {
    "lead_month": "all_months",
    "vertical": "all_verticals",
    "source": "all_sources",
}


def compare_rate_definitions(lead_mart: DataFrame) -> DataFrame:
    """Compute each cohort's unrounded rate under alternative conversion definitions."""
    is_converted = F.col("has_conversion")
    lead_count = F.count("*")
    numerators = {
        "standard_rate": F.count_if(is_converted),
        "with_pending_rate": F.count_if(
            is_converted | (F.col("pending_contract_count") > 0)
        ),
        "active_only_rate": F.count_if(F.col("active_contract_count") > 0),
        "contracts_per_lead": F.sum("conversion_count"),
    }
    rates = [
        (numerator / lead_count).alias(name) for name, numerator in numerators.items()
    ]
    return (
        with_cohort(lead_mart)
        .groupBy(*COHORT)
        .agg(lead_count.alias("lead_count"), *rates)
    )


def compute_subtotals(lead_mart: DataFrame) -> DataFrame:
    """Cube counts, exact distinct customers and conversion rate by month, vertical and source.

    The ``all_*`` flags distinguish a rolled-up dimension from a null value. Each customer is
    counted only in their first cohort within each subtotal. This makes the counts additive, so the
    cube expands cohort rows rather than lead rows into the eight grouping sets.
    """
    # Every subset of three dimensions is a prefix of one of their rotations.
    flags_by_id = {}
    for offset in range(len(COHORT)):
        order = COHORT[offset:] + COHORT[:offset]
        window = Window.partitionBy("customer_id").orderBy(*order)
        grouping_id = 2 ** len(COHORT) - 1
        is_group_start = F.row_number().over(window) == 1
        flags_by_id[grouping_id] = is_group_start
        for name in order:
            grouping_id -= 2 ** COHORT[::-1].index(name)
            is_group_start |= ~F.col(name).eqNullSafe(F.lag(name).over(window))
            flags_by_id[grouping_id] = is_group_start
    first_flags = {f"first_{gid}": flags_by_id[gid] for gid in sorted(flags_by_id)}

    sums = [F.sum(name).alias(name) for name in COHORT_COUNTS]
    counts = [
        F.count_if(F.col(name) & F.isnotnull("customer_id")).alias(name)
        for name in first_flags
    ]
    customer_count = F.get(
        F.array(*map(F.sum, first_flags)), F.grouping_id().cast("int")
    )
    rollup_flags = [
        (F.grouping(name) == 1).alias(flag) for name, flag in _SUBTOTAL_FLAGS.items()
    ]
    return (
        with_cohort(lead_mart)
        .groupBy("customer_id", *COHORT)
        .agg(*cohort_aggregates())
        .withColumns(first_flags)
        .groupBy(*COHORT)
        .agg(*sums, *counts)
        .cube(*COHORT)
        .agg(*rollup_flags, *sums, customer_count.alias("customer_count"))
        .select(*_SUBTOTAL_FLAGS.values(), *COHORT, *COHORT_COUNTS, "customer_count")
        .withColumn(
            "conversion_rate", F.col("converted_lead_count") / F.col("lead_count")
        )
    )


def compute_conversion_curve(lead_mart: DataFrame) -> DataFrame:
    """Compute cumulative converted leads by lead month and age in calendar months, filling gaps."""
    lead_month = month_start("created_date")
    age = F.months_between(month_start("first_conversion_date"), lead_month).cast("int")
    by_age = lead_mart.groupBy(
        lead_month.alias("lead_month"), age.alias("age_months")
    ).count()
    age_entry = F.when(F.col("age_months").isNotNull(), F.struct("age_months", "count"))
    cohorts = (
        by_age.dropna(subset=["lead_month"])
        .groupBy("lead_month")
        .agg(
            F.sum("count").alias("lead_count"),
            F.sequence(F.lit(0), coalesce_zero(F.max("age_months"))).alias("ages"),
            F.map_from_entries(F.collect_list(age_entry)).alias("converted_at"),
        )
    )
    running_sum = F.sum("newly_converted").over(
        running_daily_window(["lead_month"], "age_months")
    )
    return (
        cohorts.withColumn("age_months", F.explode("ages"))
        .withColumn(
            "newly_converted",
            coalesce_zero(F.try_element_at("converted_at", "age_months")),
        )
        .select("lead_month", "age_months", "lead_count", "newly_converted")
        .withColumn("converted_so_far", running_sum)
        .withColumn("rate_so_far", F.col("converted_so_far") / F.col("lead_count"))
    )


def get_top_customers(lead_mart: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` customers by active premium in each vertical and region."""
    measures = ["active_contract_count", "total_active_premium"]
    customers = (
        lead_mart.filter(
            F.col("customer_id").isNotNull() & (F.col("active_contract_count") > 0)
        )
        .groupBy(
            label_or_unknown("vertical"), label_or_unknown("region"), "customer_id"
        )
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    # Round so that floating-point summation order cannot break ties between equal totals.
    order = [F.round("total_active_premium", 6).desc(), F.col("customer_id")]
    ranked = top_per_key(customers, ["vertical", "region"], order, size)
    return ranked.select("vertical", "region", "position", "customer_id", *measures)
